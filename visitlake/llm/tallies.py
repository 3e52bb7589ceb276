"""Fixed-size tallies of hash values over a whole table, summed in slices by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Counters of a tally; its size never grows with the data.
CELLS = 1 << 21
_SLICES = 64
_WIDTH = CELLS // _SLICES


def cells(hashes: np.ndarray) -> np.ndarray:
    """The counter of each 64-bit hash."""
    return (hashes >> np.uint64(43)).astype(np.int64)


def slices(counts: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """One task's counters as (slice, counters) rows, without slices that are all zero."""
    for k, part in enumerate(counts.astype("<u4").reshape(_SLICES, _WIDTH)):
        if part.any():
            yield k, part.tobytes()


def _summed(typical: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch["slice"].to_pylist(), batch["counters"]):
                sums[k] = sums.get(k, 0) + np.frombuffer(part.as_py(), "<u4").astype(np.uint64)
        if typical:
            sums = {k: np.maximum(x.astype(np.float64) - np.median(x), 0) for k, x in sums.items()}
        # A quarter of a power of two is fine enough to tell common hashes from rare ones.
        levels = [np.round(4 * np.log2(x + 1.0)).astype(np.uint8).tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())], ["slice", "counters"])

    return run


def levels(parts: DataFrame, typical: bool = False) -> np.ndarray:
    """Four times the binary logarithm of each counter, from (slice, counters) rows of all tasks.

    In a large table every counter is shared by many rare hashes. ``typical``
    takes off what a counter usually holds, so that common hashes still stand out.

    The result has ``CELLS`` bytes whatever the size of the table, so it can
    travel with the tasks that look hashes up in it.
    """
    out = np.zeros((_SLICES, _WIDTH), np.uint8)
    for row in parts.select("slice", "counters").repartition("slice").mapInArrow(_summed(typical), "slice int, counters binary").collect():
        out[row["slice"]] = np.frombuffer(row["counters"], np.uint8)
    return out.reshape(-1)
