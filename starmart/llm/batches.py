"""Add columns to a DataFrame from Python code that sees bounded slices of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """`batch` in runs of rows whose `column` texts hold about `limit` bytes; one longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64) + 64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(
    df: DataFrame, inputs: list[str], schema: str, task: Callable[[], Callable[..., list]]
) -> DataFrame:
    """`df` with the columns that `schema` (DDL) names.

    `task()` runs once in each Spark task and returns a function from the Arrow arrays of `inputs`
    (the first one a text column, by which rows are sliced) to one list or array per new column.
    A new column replaces one of the same name, in any case; all others pass through unchanged.
    """
    new = StructType.fromDDL(schema)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    arrow = to_arrow_schema(StructType([*kept, *new]))
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = task()
        for batch in batches:
            for part in slices(batch, inputs[0]):
                made = compute(*(part.column(c) for c in inputs))
                columns = [part.column(c) for c in names]
                for values, field in zip(made, list(arrow)[len(names) :], strict=True):
                    is_array = isinstance(values, pa.Array)
                    columns.append(values.cast(field.type) if is_array else pa.array(values, field.type))
                yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return df.select(*{**dict.fromkeys(names), **dict.fromkeys(inputs)}).mapInArrow(run, StructType([*kept, *new]))
