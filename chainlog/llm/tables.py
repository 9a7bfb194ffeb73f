"""Summing fixed-size tables of counters that every task fills for itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Counters in one row, so that many tasks share the summing.
BLOCK = 1 << 14


def rows_of(table: np.ndarray) -> tuple[list[int], list[bytes]]:
    """A flat table cut into blocks: their numbers and their bytes; blocks of zeros are left out."""
    blocks = [(i // BLOCK, table[i : i + BLOCK]) for i in range(0, len(table), BLOCK)]
    kept = [(at, part.tobytes()) for at, part in blocks if part.any()]
    return [at for at, _ in kept], [data for _, data in kept]


def summed(rows: DataFrame, size: int, dtype: type) -> np.ndarray:
    """The sum of all tables given as ``(block int, data binary)`` rows: ``size`` numbers, whatever the input.

    Tasks add the rows of their blocks as these stream in; only the sums, one
    table in all, reach the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(data, dtype)
                sums[at] = sums[at] + part if at in sums else part
        yield pa.RecordBatch.from_pydict({"block": pa.array(list(sums), pa.int32()), "data": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    total = np.zeros(size, dtype)
    for row in rows.select("block", "data").repartition("block").mapInArrow(add, "block int, data binary").toLocalIterator():
        part = np.frombuffer(row.data, dtype)
        total[row.block * BLOCK : row.block * BLOCK + len(part)] = part
    return total
