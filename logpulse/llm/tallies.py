"""Sum one bounded array over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CELLS = 1 << 16


def tally(df: DataFrame, size: int, add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """Let ``add`` count batches into an array of ``size`` doubles per task, and sum the tasks' arrays.

    The arrays are cut into blocks that are summed in parallel.  ``size`` must
    not depend on the input.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            add(sums, batch)
        for block in range(0, size, CELLS):
            part = sums[block:block + CELLS]
            if part.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()),
                                                  "sums": pa.array([part.astype("f4").tobytes()], pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(s, "f4").astype(np.float64) for s in table["sums"].to_pylist()], axis=0)
        return pa.table({"block": table["block"][:1], "sums": pa.array([total.astype("f4").tobytes()], pa.binary())})

    schema = "block int, sums binary"
    out = np.zeros(size)
    for row in df.mapInArrow(count, schema).groupBy("block").applyInArrow(lambda t: merge(t), schema).collect():
        out[row["block"]:row["block"] + CELLS] = np.frombuffer(row["sums"], "f4")
    return out
