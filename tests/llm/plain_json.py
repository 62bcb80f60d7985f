"""Reference implementations and random inputs for JSON Schema validation and canonical JSON."""

import json
import operator
import re

SCHEMA = {
    "type": "object",
    "description": "braces in strings }} do not count",
    "properties": {
        "city": {"type": "string", "minLength": 1, "maxLength": 5},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "unit": {"enum": ["C", 1]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["at"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}

_TYPES = {
    "object": [dict],
    "array": [list],
    "string": [str],
    "boolean": [bool],
    "null": [type(None)],
    "number": [int, float],
}

# Maps each bound keyword to its JSON type and the comparison that the value or length must satisfy.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}


def canonical(value):
    def parse_number(text):
        return int(float(text)) if float(text).is_integer() else float(text)

    normalized = json.loads(json.dumps(value), parse_float=parse_number)
    return json.dumps(
        normalized, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )


def reference_violations(value, schema, path="$", root=None):
    """Validate a value against a JSON Schema and return the set of violations."""
    if isinstance(schema, bool):
        return set() if schema else {f"{path}: not allowed"}
    root = root or schema
    (json_type,) = (name for name, types in _TYPES.items() if type(value) in types)
    matching_types = {
        json_type,
        "integer" if json_type == "number" and value % 1 == 0 else json_type,
    }

    def count_matches(subschemas):
        return sum(
            not reference_violations(value, subschema, path, root)
            for subschema in subschemas
        )

    validators = {
        "type": lambda rule: matching_types
        & ({rule} if isinstance(rule, str) else set(rule)),
        "enum": lambda rule: canonical(value) in map(canonical, rule),
        "const": lambda rule: canonical(value) == canonical(rule),
        "pattern": lambda rule: json_type != "string" or re.search(rule, value),
        "uniqueItems": lambda _: json_type != "array"
        or len(set(map(canonical, value))) == len(value),
        "anyOf": count_matches,
        "oneOf": lambda rule: count_matches(rule) == 1,
        "not": lambda rule: not count_matches([rule]),
    }
    failed_keywords = [
        keyword
        for keyword, rule in schema.items()
        if keyword in validators and not validators[keyword](rule)
    ]
    for keyword, (target_type, compare) in _BOUNDS.items():
        if keyword in schema and json_type == target_type:
            size = value if json_type == "number" else len(value)
            failed_keywords += [keyword] * (not compare(size, schema[keyword]))
    violations = {f"{path}: {keyword}" for keyword in failed_keywords}
    nested_checks = [(value, subschema, path) for subschema in schema.get("allOf", [])]
    if "$ref" in schema:
        nested_checks.append(
            (value, root["$defs"][schema["$ref"].rpartition("/")[2]], path)
        )
    if json_type == "object":
        violations |= {
            f"{path}.{key}: required"
            for key in set(schema.get("required", [])) - set(value)
        }
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        nested_checks += [
            (child, properties.get(key, additional_schema), f"{path}.{key}")
            for key, child in value.items()
        ]
    if json_type == "array":
        item_schemas = schema.get("prefixItems", []) + [
            schema.get("items", True)
        ] * len(value)
        nested_checks += [
            (child, item_schemas[index], f"{path}[{index}]")
            for index, child in enumerate(value)
        ]
    return violations.union(
        *(reference_violations(*check, root) for check in nested_checks)
    )


def random_value(rng, depth=2):
    shape = rng.randrange(4 if depth else 2)
    if shape == 2:
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    if shape == 3:
        return {
            key: random_value(rng, depth - 1)
            for key in rng.sample("abc", rng.randrange(4))
        }
    return rng.choice([None, True, 0, 1, 2.0, 2.5, -3, "", "a", "é1", "C"])


def random_schema(rng, depth=3, refs=("#/$defs/part", "#/$defs/tree")):
    def make_subschema():
        return random_schema(rng, depth - 1, refs)

    def make_subschemas():
        return [make_subschema() for _ in range(rng.randint(1, 3))]

    if rng.random() < 0.1:
        return rng.random() < 0.7
    factories = {
        "type": lambda: rng.choice(["integer", rng.sample([*_TYPES], 3)]),
        "enum": lambda: [random_value(rng, 1) for _ in range(6)],
        "const": lambda: random_value(rng, 0),
        "pattern": lambda: rng.choice(["^a", r"\d$"]),
        "uniqueItems": lambda: True,
        "required": lambda: rng.sample("abc", 2),
        **dict.fromkeys(rng.sample([*_BOUNDS], 4), lambda: rng.randrange(3)),
    }
    if refs:
        factories["$ref"] = lambda: rng.choice(refs)
    if depth:
        factories |= dict.fromkeys(
            ["allOf", "anyOf", "oneOf", "prefixItems"], make_subschemas
        )
        factories |= dict.fromkeys(
            ["not", "items", "additionalProperties"], make_subschema
        )
        factories["properties"] = lambda: dict(zip("abc", make_subschemas()))
    return {
        keyword: factories[keyword]()
        for keyword in rng.sample([*factories], rng.randint(1, 3))
    }
