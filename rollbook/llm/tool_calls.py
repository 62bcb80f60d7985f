"""Order the tool calls in chat transcripts so that each call is followed by its result.

Only DataFrame operations are used, so no Python runs on the executors. The output has one row per
message, and no step aggregates a whole conversation. Linking and ordering use ids and hashes, so
tool result text is shuffled once, and other text is shuffled only if it is duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.canonical_json import is_valid_json, parse_canonical
from rollbook.llm.corpus import write_step
from rollbook.llm.json_schema import find_invalid_patterns, violations
from rollbook.operators import union_all
from rollbook.operators.ordered import nulls_last, add_row_number
from rollbook.operators.paths import longest_chains
from rollbook.operators.skew import skew_safe_join
from rollbook.sources.scratch import get_materialized_count

MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, call_id string, "
    "calls array<struct<id: string, name: string, arguments: string, after: array<string>>>"
)


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link calls to results by id, order and validate them, and serialise each as canonical JSON.

    ``messages`` follows ``MESSAGES_SCHEMA``. A message with role ``tool`` is the result of the call
    ``call_id``. Any other message may contain ``calls``, each listing its dependencies in ``after``.
    ``tools`` contains each tool's ``name`` and the JSON Schema of its ``parameters``.

    Returns conv_id, turn, step, tie, role, call_id, problems and message. The first four define a
    total order over distinct messages. Step 0 of a turn holds its text messages, then its unmatched
    results, each sorted by hash. Calls come next in topological order, each followed by its result.
    ``message`` has sorted keys, normalized numbers, no extra whitespace and no null fields. Rows
    with ``problems`` are kept. The possible problems are:

    - ``missing id``, and ``repeated id`` for all but the first call and result with the same id;
    - ``no result`` for a call, and ``no call`` for a result, which stays in its original turn;
    - ``unknown dependency``, ``later dependency`` and ``cyclic dependency`` (cyclic calls sort last);
    - ``unknown tool`` and ``invalid schema``;
    - ``invalid JSON`` and ``number out of range``, where the arguments are kept as a JSON string;
    - anything ``json_schema.violations`` reports: schema violations and unchecked keywords.

    Rows are deduplicated. Null text is treated as empty, null arguments as ``{}``, and a null
    conv_id or turn as its own group. Duplicate tools use the lexicographically smallest schema.
    Other columns are ignored, and empty input produces empty output.
    """
    normalized = messages.selectExpr(
        "conv_id", "turn", "role", "coalesce(text, '') AS text", "call_id", "calls"
    )
    is_result = F.col("role").eqNullSafe("tool")
    key_columns = {
        "digest": F.xxhash64(*normalized.columns),
        "link": F.when(is_result, _call_join_key("call_id")),
        "order": _dedup_sort_key(F.col("text")),
    }
    normalized = normalized.withColumns(key_columns)
    key_counts = write_step(normalized.groupBy(*key_columns).count())
    calls = _order_and_match_calls(
        _validate_arguments(_extract_calls(normalized.where(~is_result)), tools),
        key_counts.dropna(subset="link"),
    )
    deduplicated = _deduplicate_by_digest(normalized, key_counts)
    return union_all(
        [
            _build_text_messages(deduplicated.where(~is_result)),
            _build_call_messages(calls),
            _build_result_messages(deduplicated.where(is_result), calls),
        ]
    )


def _deduplicate_by_digest(df: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Deduplicate rows, comparing full rows only when their ``digest`` occurs more than once."""
    duplicate_digests = write_step(key_counts.where("count > 1").select("digest"))
    if not get_materialized_count(duplicate_digests):
        return df
    unique, candidates = (
        skew_safe_join(df, duplicate_digests, "digest", how) for how in ("anti", "semi")
    )
    return unique.unionByName(write_step(candidates.distinct()))


def _call_join_key(id_column: str) -> Column:
    """Build a join key from the conversation id and call id; null if the call id is null."""
    return F.concat(F.to_json(F.array("conv_id")), id_column)


def _dedup_sort_key(content: Column) -> Column:
    """Build the sort key that ranks rows with the same id: turn, then content hash."""
    return F.struct("turn", F.xxhash64(content).alias("content"))


def _collect_problems(checks: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )


def _extract_calls(messages: DataFrame) -> DataFrame:
    exploded = messages.select(
        "conv_id", "turn", "role", F.posexplode("calls").alias("place", "call")
    )
    calls = exploded.selectExpr(
        "* EXCEPT (call)",
        "call.id AS call_id",
        "call.name",
        "coalesce(call.arguments, '{}') AS arguments",
        "array_sort(array_distinct(array_compact(coalesce(call.after, array())))) AS after",
    )
    sort_key = _dedup_sort_key(F.to_json(F.struct(*calls.columns)))
    return calls.distinct().withColumns(
        {"link": _call_join_key("call_id"), "order": sort_key}
    )


def _validate_arguments(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Record argument validation errors in ``problems`` and convert arguments to canonical JSON."""
    unique_tools = tools.groupBy("name").agg(
        F.expr("coalesce(min(parameters), '{}') AS given")
    )
    canonical_schema = F.to_json(parse_canonical(F.col("given"))).alias("schema")
    schemas = write_step(
        unique_tools.select("name", canonical_schema, F.lit(True).alias("known"))
    )
    parsed = skew_safe_join(calls, schemas, "name", "left").withColumns(
        {"value": parse_canonical(F.col("arguments")), "rules": F.parse_json("schema")}
    )
    parse_failed = F.isnull("value")
    prechecks = {
        "unknown tool": F.isnull("known"),
        "invalid schema": F.col("known") & F.isnull("schema"),
        "invalid JSON": parse_failed & ~is_valid_json(F.col("arguments")),
        "number out of range": parse_failed & is_valid_json(F.col("arguments")),
    }
    invalid_patterns = find_invalid_patterns(schemas, F.parse_json("schema"))
    schema_errors = violations(F.col("value"), F.col("rules"), invalid_patterns)
    output_columns = {
        "problems": F.when(
            parse_failed | F.isnull("rules"), _collect_problems(prechecks)
        ).otherwise(schema_errors),
        "arguments": F.to_json(F.coalesce("value", F.col("arguments").cast("variant"))),
    }
    return write_step(
        parsed.withColumns(output_columns).drop("known", "schema", "value", "rules")
    )


def _order_and_match_calls(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Add each call's ``step``, its result's sort key as ``answer``, and all its problems."""
    earliest = F.min(F.struct("order", "conv_id", "after")).alias("first")
    first_calls = write_step(
        calls.where("link IS NOT NULL").groupBy("link").agg(earliest)
    )
    first_results = results.groupBy("link").agg(F.min("order").alias("answer"))
    # Both sides have one row per join key, so no hot key can skew the hash join.
    linked = first_calls.join(first_results.hint("shuffle_hash"), "link", "left")
    call_metadata = linked.join(
        _resolve_dependencies(first_calls), "link", "left"
    ).select("*", "first.order")
    enriched = skew_safe_join(calls, call_metadata, ["link", "order"], "left")
    enriched = enriched.withColumn("is_first", F.isnotnull("first"))
    checks = {
        "missing id": F.isnull("link"),
        "repeated id": F.isnotnull("link") & ~F.col("is_first"),
        "no result": F.col("is_first") & F.isnull("answer"),
        "unknown dependency": F.col("needs_unknown"),
        "later dependency": F.col("needs_later"),
        "cyclic dependency": F.col("cyclic"),
    }
    validated = enriched.drop("first").withColumns(
        {
            "problems": F.concat(_collect_problems(checks), "problems"),
            "depth": F.expr("IF(cyclic, NULL, coalesce(depth, 0))"),
        }
    )
    sort_keys = nulls_last("depth", "place", "order")
    ranked = add_row_number(
        validated, ["conv_id", "turn"], sort_keys, "position", sized_by=calls
    )
    return write_step(ranked.withColumn("step", 2 * F.col("position") - 1))


def _resolve_dependencies(first_calls: DataFrame) -> DataFrame:
    """Return the error flags and the depth within its turn for each call that has dependencies.

    Depth is the length of the longest dependency chain, so sorting by it gives a topological order.
    """
    call_turns = first_calls.selectExpr(
        "link AS needed", "first.order.turn AS needed_turn", "true AS known"
    )
    dependencies = first_calls.selectExpr(
        "link", "first.conv_id", "first.order.turn", "explode(first.after) AS id"
    )
    dependencies = write_step(
        skew_safe_join(
            dependencies.withColumn("needed", _call_join_key("id")),
            call_turns,
            "needed",
            "left",
        )
    )
    edges = dependencies.where("known AND turn <=> needed_turn").selectExpr(
        "link AS src", "needed AS dst"
    )
    depths = longest_chains(edges).selectExpr(
        "node AS link", "depth", "depth IS NULL AS cyclic"
    )
    error_flags = dependencies.groupBy("link").agg(
        F.expr("bool_or(known IS NULL) AS needs_unknown"),
        F.expr("bool_or(needed_turn > turn) AS needs_later"),
    )
    return error_flags.join(depths, "link", "left")


def _build_text_messages(messages: DataFrame) -> DataFrame:
    """Build the plain text messages, skipping those that have tool calls but no text."""
    text_messages = messages.where("text <> '' OR coalesce(array_size(calls), 0) = 0")
    with_defaults = text_messages.withColumns(
        {"step": F.lit(0), "call_id": F.lit(None), "problems": F.array()}
    )
    return _serialise_messages(with_defaults, content=F.col("text"))


def _build_call_messages(calls: DataFrame) -> DataFrame:
    arguments = F.parse_json("arguments").alias("arguments")
    call = F.struct("after", arguments, F.col("call_id").alias("id"), "name")
    return _serialise_messages(calls, tool_call=call)


def _build_result_messages(results: DataFrame, calls: DataFrame) -> DataFrame:
    first_calls = calls.where("is_first").selectExpr(
        "link", "answer", "turn AS call_turn", "step"
    )
    is_first_result = F.col("order") == F.col("answer")
    linked = skew_safe_join(
        results, first_calls.hint("shuffle_hash"), "link", "left"
    ).withColumns(
        {
            "turn": F.when(is_first_result, F.col("call_turn")).otherwise(
                F.col("turn")
            ),
            "step": F.when(is_first_result, F.col("step") + 1).otherwise(0),
            "problems": _collect_problems(
                {"no call": F.isnull("step"), "repeated id": ~is_first_result}
            ),
        }
    )
    return _serialise_messages(
        linked, content=F.col("text"), tool_call_id=F.col("call_id")
    )


def _serialise_messages(df: DataFrame, **fields: Column) -> DataFrame:
    sorted_fields = sorted({"role": F.col("role"), **fields}.items())
    body = F.struct(*(value.alias(name) for name, value in sorted_fields))
    message = F.to_json(body, {"ignoreNullFields": "true"}).alias("message")
    tiebreaker = f"shiftrightunsigned(xxhash64(message), 2) + IF(role = 'tool', {2**62}, 0) AS tie"
    return df.select("*", message).selectExpr(
        "conv_id", "turn", "step", tiebreaker, "role", "call_id", "problems", "message"
    )
