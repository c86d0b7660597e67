"""Running counts of rejected messages over restarts, with state that follows the gaps in the log. Messages are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
from shelfsearch.streaming.search import in_ranges, merged_ranges


def test_ranges_hold_exactly_the_offsets():
    rng = np.random.default_rng(1)
    starts = ends = np.zeros(0, np.int64)
    seen: set[int] = set()
    for _ in range(40):
        new = np.array(sorted({int(o) for o in rng.integers(0, 300, 12)} - seen), np.int64)
        starts, ends = merged_ranges(starts, ends, new)
        seen |= set(new.tolist())
        assert in_ranges(np.arange(-2, 305), starts, ends).tolist() == [o in seen for o in range(-2, 305)]
        assert len(starts) == sum(o - 1 not in seen for o in seen)
