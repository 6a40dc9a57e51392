"""The best few rows of many groups, kept while more rows come in."""

from __future__ import annotations

import numpy as np


class Best:
    """For each group the ``k`` rows of highest score; of equal scores, those of smallest id."""

    def __init__(self, groups: int, k: int) -> None:
        self.k = k
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        #: The score that a row needs to get in: that of a full group's last row.
        self.least = np.full(groups, np.iinfo(np.int64).min)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(group):
            return
        group, score, ids = (np.concatenate([a, b]) for a, b in ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, ~score, group))
        group = group[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = order[place < self.k]
        self.least[group[place == self.k - 1]] = score[order[place == self.k - 1]]
        self.group, self.score, self.id = group[place < self.k], score[kept], ids[kept]
