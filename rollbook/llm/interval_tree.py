"""Maximal repeat detection using a stack-based scan of an enhanced suffix array.

Follows Abouelhoda, Kurtz and Ohlebusch (2004). Sorted suffixes that share a prefix form an LCP
(longest common prefix) interval, the intervals nest as a tree, and an interval is a maximal repeat
if its members are not all preceded by the same byte. The suffix array here is sparse, so a repeat
may start before its suffixes do: each interval is extended left for as long as its members match.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple


class Suffix(NamedTuple):
    """The bytes from a position onward, the reversed left context, and the count of that pair."""

    right: bytes
    left: bytes
    copies: int


class Repeat(NamedTuple):
    """The number of bytes that member suffixes share ``before`` and ``after`` their positions."""

    before: int
    after: int
    members: Sequence[int]


def scan_repeats(suffixes: Sequence[Suffix], min_length: int) -> Iterator[Repeat]:
    """Yield each maximal repeat in the sorted suffixes once, with all suffixes that share it."""
    for left_len, right_len, members, _ in _extended_intervals(suffixes, min_length):
        # If all members continue with the same byte, a deeper interval reports them.
        next_byte = suffixes[min(members)].right[right_len : right_len + 1]
        if (
            not next_byte
            or next_byte != suffixes[max(members)].right[right_len : right_len + 1]
        ):
            yield Repeat(left_len, right_len, members)


def scan_window_repeats(
    suffixes: Sequence[Suffix], window_size: int
) -> Iterator[Repeat]:
    """Yield the ``scan_repeats`` results containing ``window_size`` bytes unique to their members."""
    seen = set()
    for left_len, _, members, min_unique_len in _extended_intervals(
        suffixes, window_size
    ):
        if min_unique_len <= window_size:
            first = min(members)
            right_len = common_prefix_length(
                suffixes[first].right, suffixes[max(members)].right
            )
            if (left_len, right_len, first) not in seen:
                seen.add((left_len, right_len, first))
                yield Repeat(left_len, right_len, members)


def check_left_right_diversity(
    suffixes: Sequence[Suffix], repeat: Repeat
) -> tuple[bool, bool]:
    """Return whether the repeat is left-diverse and right-diverse within the available context."""
    left_len, right_len, members = repeat
    preceding = {suffixes[i].left[left_len : left_len + 1] for i in members} - {b""}
    following = {suffixes[i].right[right_len : right_len + 1] for i in members} - {b""}
    return len(preceding) > 1, len(following) > 1


def _extended_intervals(
    suffixes: Sequence[Suffix], min_length: int
) -> Iterator[tuple[int, int, list[int], int]]:
    """Yield left length, right length, members, and the shortest length unique to those members."""
    rights, lefts, counts = zip(*suffixes)
    for right_len, parent_right_len, first, end in prefix_intervals(rights, counts):
        members = [
            i for i in range(first, end) if len(lefts[i]) + right_len >= min_length
        ]
        members.sort(key=lefts.__getitem__)
        extensions = prefix_intervals(
            [lefts[i] for i in members], [counts[i] for i in members]
        )
        for left_len, parent_left_len, low, high in extensions:
            if left_len + right_len >= min_length:
                yield left_len, right_len, members[
                    low:high
                ], parent_left_len + parent_right_len + 2


def prefix_intervals(
    strings: Sequence[bytes], counts: Sequence[int]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(length, parent_length, first, end)`` for each LCP interval, children before parents.

    ``length`` is the common prefix length, and ``parent_length`` is that of the parent interval, or
    -1 if there is none. The strings must be sorted. A count of n is treated as n equal strings.
    """
    lcp = [*(common_prefix_length(a, b) for a, b in pairwise(strings)), -1]
    stack = [(-1, 0)]
    for i, string in enumerate(strings):
        if counts[i] > 1 and len(string) > stack[-1][0]:
            stack.append((len(string), i))
        first = i
        while stack[-1][0] > lcp[i]:
            length, first = stack.pop()
            yield length, max(stack[-1][0], lcp[i]), first, i + 1
        if stack[-1][0] < lcp[i]:
            stack.append((lcp[i], first))


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (difference.bit_length() + 7) // 8
