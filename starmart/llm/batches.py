"""Apply Python functions to DataFrame rows or groups in bounded-size Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.shipping import ship_package

# Vectorized code uses tens of bytes per byte of text and is fastest when data fits in CPU cache.
_SLICE_BYTES = 1 << 20
_ROWS_PER_BATCH = 1024

Batches = Iterator[pa.RecordBatch]


def slice_bounds(texts: pa.Array) -> Iterable[tuple[int, int]]:
    """Return ``[start, end)`` row ranges that each hold about 1 MB of text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return _get_run_bounds(np.diff(np.cumsum(sizes) // _SLICE_BYTES), len(texts))


def map_batch_slices(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to slices of each Arrow batch. It must return columns matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in slice_bounds(batch[text_col]):
                yield _to_record_batch(func(batch[start:end]), arrow_schema)
            # Python workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups_streaming(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[Batches], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func``, which yields rows, to each group's batches, sorted by ``order_by``.

    Keys must not be null. Unlike ``applyInArrow``, this has negligible per-group overhead.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        keyed_slices = (
            item for batch in batches for item in _split_by_key(batch, keys)
        )
        groups = (
            map(itemgetter(1), group)
            for _, group in groupby(keyed_slices, itemgetter(0))
        )
        results = (row for group in groups for row in func(group))
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield _to_record_batch(list(zip(*batch_rows)), arrow_schema)

    ship_package(df.sparkSession)
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Run ``map_groups_streaming`` with one batch per group. The caller must bound group size."""
    return map_groups_streaming(
        df, keys, order_by, lambda batches: func(pa.concat_batches(batches)), schema
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, mapping nulls to empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def _split_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
    change_mask = np.any([column[1:] != column[:-1] for column in key_columns], axis=0)
    for start, end in _get_run_bounds(change_mask, len(batch)):
        yield [column[start] for column in key_columns], batch[start:end]


def _get_run_bounds(change_mask: np.ndarray, size: int) -> Iterable[tuple[int, int]]:
    return (
        pairwise([0, *(np.flatnonzero(change_mask) + 1).tolist(), size]) if size else ()
    )


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    columns = columns or [[]] * len(schema)
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
