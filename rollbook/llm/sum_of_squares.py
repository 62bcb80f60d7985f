"""Online bin packing with the Sum-of-Squares algorithm (Csirik et al., 2006)."""

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset ``start`` in a document of ``total`` tokens."""

    doc_id: int | None
    start: int
    total: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        """Return a slice of this piece, copied so it does not keep the original array alive."""
        return Piece(
            self.doc_id, self.start + start, self.total, self.ids[start:end].copy()
        )


Window = list[Piece]

_INFEASIBLE_COST = np.iinfo(np.int32).max // 2


class SumOfSquaresPacker:
    """Places each piece to minimize the sum of squared open-window counts per fill level.

    This keeps a few windows open at many fill levels, so most pieces soon find an exact fit.
    Placement reads only the level histogram, so its cost is independent of the open-window count.

    Lengths that never sum to the capacity would leave an unbounded number of windows open, so once
    ``max_open`` is reached only open windows are considered. A piece that fits none is split to
    fill the window whose closing reduces the sum most, and the remainder is placed as usual.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        if capacity < 1 or max_open < 1:
            raise ValueError("A packer needs room for one id in one open window")
        self.capacity = capacity
        # Open windows per fill level. Empty and full windows are not open, so both ends stay 0.
        self.levels = np.zeros(capacity + 1, np.int32)
        self._open: dict[int, list[Window]] = defaultdict(list)
        self._max_open = max_open

    def add(self, document: Piece) -> Iterator[Window]:
        """Pack a document and yield the windows it fills, splitting it only if no window fits."""
        offset = 0
        while offset < len(document.ids):
            level = self.best_level(min(len(document.ids) - offset, self.capacity))
            window = []
            if level:
                window = self._open[level].pop()
                self.levels[level] -= 1
            piece = document.part(offset, offset + self.capacity - level)
            window.append(piece)
            offset = offset + len(piece.ids)
            level = level + len(piece.ids)
            if level == self.capacity:
                yield window
            else:
                self._open[level].append(window)
                self.levels[level] += 1

    def best_level(self, size: int) -> int:
        """Return the lowest-cost fill level, or 0 for a new window. Ties go to the fullest."""
        source_counts = self.levels[: self.capacity - size + 1]
        can_open = size == self.capacity or self.levels.sum() < self._max_open
        if not can_open and not source_counts.any():
            return self.capacity - int(self.levels[::-1].argmax())
        removal_cost = np.where(
            source_counts > 0, 1 - 2 * source_counts, _INFEASIBLE_COST
        )
        insertion_cost = 2 * self.levels[size:] + 1
        removal_cost[0], insertion_cost[-1] = 0 if can_open else _INFEASIBLE_COST, 0
        return (
            len(source_counts) - 1 - int((removal_cost + insertion_cost)[::-1].argmin())
        )

    def flush(self, max_gap: int) -> Iterator[Window]:
        """Yield all open windows, splitting the emptiest to fill gaps larger than ``max_gap``."""
        by_level = sorted(self._open.items())
        windows = deque(
            window for _, level_windows in by_level for window in level_windows
        )
        self._open.clear()
        self.levels[:] = 0
        while windows:
            window = windows.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while gap > max_gap and windows:
                piece = windows[0].pop()
                if len(piece.ids) > gap:
                    windows[0].append(piece.part(gap))
                elif not windows[0]:
                    windows.popleft()
                window.append(piece.part(0, gap))
                gap -= len(window[-1].ids)
            yield window
