"""What array functions leave behind in a worker."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from trendmill.llm.textarrays import tidy


def resident_mb() -> float:
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_freed_memory_is_given_back():
    kept = []

    def work(batches):
        for batch in batches:
            arrays = [np.ones(12_000) for _ in range(2000)]  # too small for pages of their own
            kept.append(np.ones(5000))  # stands behind them, so they are not freed from the end
            yield batch
            del arrays

    batch = pa.record_batch({"x": [1]})
    begin = resident_mb()
    stream = tidy(work)(iter([batch]))
    assert next(stream) is batch
    assert resident_mb() > begin + 150
    assert list(stream) == []
    assert resident_mb() < begin + 50
