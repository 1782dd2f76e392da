"""Adds up fixed-size arrays that tasks have counted on their own rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PARTS = 32
_SCHEMA = pa.schema([("part", pa.int32()), ("cells", pa.binary())])


def summed(rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum over all tasks of the float32 array that ``count`` returns for
    one task's batches.  Its length must be the same everywhere and a multiple
    of ``PARTS``: each part of the array is added up by one task, a row at a
    time, and only the sum comes to the driver.  No rows: an empty array."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = count(batches)
        if cells.any():
            yield pa.RecordBatch.from_arrays([
                pa.array(range(PARTS), pa.int32()),
                pa.array([x.tobytes() for x in np.split(cells.astype(np.float32), PARTS)], pa.binary())], schema=_SCHEMA)

    def per_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(batch["part"].to_pylist(), batch["cells"], strict=True):
                values = np.frombuffer(cells.as_buffer(), np.float32)
                if part in total:
                    total[part] += values
                else:
                    total[part] = values.astype(np.float64)
        if total:
            yield pa.RecordBatch.from_arrays([
                pa.array(list(total), pa.int32()),
                pa.array([x.astype(np.float32).tobytes() for x in total.values()], pa.binary())], schema=_SCHEMA)

    schema = "part int, cells binary"
    parts = sorted(rows.mapInArrow(per_task, schema).repartition(PARTS, "part").mapInArrow(per_part, schema).collect())
    return np.concatenate([np.frombuffer(x.cells, np.float32) for x in parts]) if parts else np.zeros(0, np.float32)
