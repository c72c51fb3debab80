"""Apply NumPy functions to DataFrames in Arrow record batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_chunks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    keep: Sequence[str],
    adds: str,
    chunk_rows: int,
) -> DataFrame:
    """Apply ``compute`` to each chunk and return the ``keep`` columns followed by its results.

    ``adds`` is the DDL schema of the results. Each result has one entry per row along its first
    axis; further axes are flattened into an array or binary column. Chunking bounds memory use
    when the results are larger than the input.
    """
    added_schema = StructType.fromDDL(adds)
    arrow_types = to_arrow_schema(added_schema).types
    names = [*keep, *added_schema.names]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_rows):
                chunk = batch.slice(start, chunk_rows)
                results = map(_to_arrow, compute(chunk), arrow_types)
                yield pa.record_batch(
                    [*(chunk[name] for name in keep), *results], names=names
                )

    return df.mapInArrow(
        process_batches,
        StructType([*(df.schema[name] for name in keep), *added_schema]),
    )


def sum_over_rows(
    df: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: Sequence[int],
) -> np.ndarray:
    """Aggregate all batches into a fixed-shape array, which ``accumulate`` updates in place.

    Each task emits only its non-zero partial sums, and Spark adds them up element-wise.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            accumulate(batch, sums)
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": sums.flat[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(compute_partial_sums, "cell bigint, total double")
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    result = np.zeros(shape)
    result.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return result


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle. Columns must be flat."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows into batches of ``batch_size`` rows; the last may be smaller."""
    buffered = []
    for batch in batches:
        while len(batch) >= (rows_needed := batch_size - sum(map(len, buffered))):
            yield pa.concat_batches([*buffered, batch.slice(0, rows_needed)])
            buffered, batch = [], batch.slice(rows_needed)
        if len(batch):
            buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def to_byte_matrix(column: pa.Array, shape: Sequence[int]) -> np.ndarray:
    """Convert a binary column whose values all have the given shape to a single uint8 array."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
        len(column), *shape
    )


def to_float_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _to_arrow(values: np.ndarray, data_type: pa.DataType) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, data_type)
    flat = np.ascontiguousarray(values).reshape(-1)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values[0].size
    if pa.types.is_binary(data_type):
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(flat)]
        return pa.Array.from_buffers(data_type, len(values), buffers)
    return pa.ListArray.from_arrays(
        offsets, pa.array(flat, data_type.value_type), type=data_type
    )
