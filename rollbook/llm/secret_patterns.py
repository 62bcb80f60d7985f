"""Regex-based detection of potential credentials in a single text."""

import re
from collections import Counter
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

# Kinds that are always reported, even if they overlap a match of another kind.
BASE_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *"""

# The full assigned value, including special characters, up to the closing quote or else whitespace.
_WHOLE_VALUE_PATTERN = (
    r""""((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|["']?([^\s"']*[^\s"',:;.)])"""
)

# Regex for each kind. The value is the matched capture group, or the full match if there is none.
_PATTERNS = {
    "assign": rf"""{_ASSIGNMENT_PATTERN}["']?([\w+/.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "whole_value": f"{_ASSIGNMENT_PATTERN}(?:{_WHOLE_VALUE_PATTERN})",
    "prefixed": r"\b(?:gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_live_|sk-|npm_|hf_|AIza)[\w-]{20,}",
    "web_token": r"\beyJ[\w-]{8,1000}\.[\w-]{8,}\.[\w-]{8,}",
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s+((?:[A-Za-z0-9+/=]{16,}\s*)+)",
    "login": r"://[^\s:/@]{1,64}:([^\s:/@]{6,128})@",
    "random": r"[A-Za-z0-9+/]{32,}={0,2}",
}
KINDS = tuple(_PATTERNS)

# Prefilter that matches every text with a candidate. Compatible with linear-time regex engines.
ANY_PATTERN = "|".join(_PATTERNS.values())

_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in _PATTERNS.items()
}
_MIN_VALUE_LENGTH = 6

# Common placeholders that stand in for real credentials in documentation and examples.
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|placeholder|changeme|your|xxxx|0000|1234", re.I
)

# Keywords that identify a hex string as a credential when they appear shortly before it.
_CREDENTIAL_WORD = re.compile(
    r"auth(?!or\b)|bearer|cred|key|pass|pwd|secret|session|token", re.I
)
_CONTEXT_LENGTH = 40

_MIN_ENTROPY_BITS = 32
_CHAR_RUN = re.compile(r"[A-Z]*[a-z]+|[A-Z]+|[0-9]+")
_MAX_RANDOM_RUN_LENGTH = 3.3


class SecretCandidate(NamedTuple):
    """A potential secret and its ``[start, end)`` offsets in code points.

    ``match_start`` may precede the value, e.g. when the match includes an assignment's name.
    """

    kind: str
    start: int
    end: int
    value: str
    match_start: int


def find_candidates(text: str) -> list[SecretCandidate]:
    """Return secret candidates ordered by start offset, then by kind.

    Each base kind contributes its leftmost non-overlapping matches. A match of any other kind is
    included only if earlier kinds do not fully cover it.
    """
    candidates = []
    uncovered = bytearray(b"\1") * len(text)
    for candidate in _iter_matches(text):
        kind, start, end, *_ = candidate
        if kind in BASE_KINDS or uncovered.find(1, start, end) >= 0:
            candidates.append(candidate)
            uncovered[start:end] = bytes(end - start)
    return sorted(candidates, key=lambda candidate: candidate.start)


def is_likely_real_secret(value: str) -> bool:
    """Return whether a value meets the entropy threshold and contains little placeholder text."""
    entropy_bits = sum(
        count * log2(len(value) / count) for count in Counter(value).values()
    )
    placeholder_chars = sum(map(len, _PLACEHOLDER.findall(value)))
    return entropy_bits >= _MIN_ENTROPY_BITS and 6 * placeholder_chars < len(value)


def is_plausible_credential(text: str, candidate: SecretCandidate) -> bool:
    """Return False for a hex candidate with no credential keyword shortly before it.

    Without context, a hex credential is indistinguishable from a checksum or a long number.
    """
    context_start = max(candidate.start - _CONTEXT_LENGTH, 0)
    return candidate.kind != "hex" or bool(
        _CREDENTIAL_WORD.search(text, context_start, candidate.start)
    )


def _iter_matches(text: str) -> Iterator[SecretCandidate]:
    for kind, pattern in _COMPILED_PATTERNS.items():
        for match in pattern.finditer(text):
            group = match.lastindex or 0
            value = match[group]
            if len(value) >= _MIN_VALUE_LENGTH and (
                kind != "random" or _looks_random(value)
            ):
                yield SecretCandidate(kind, *match.span(group), value, match.start())


def _looks_random(value: str) -> bool:
    """Return whether a value switches often between lowercase, uppercase and digits.

    Generated strings do, while long words and paths rarely do.
    """
    is_mixed = all(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return is_mixed and len(value) <= _MAX_RANDOM_RUN_LENGTH * len(
        _CHAR_RUN.findall(value)
    )
