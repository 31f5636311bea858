"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import ctypes
import gc
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from labcohort.operators.sizing import get_shuffle_partitions

SLICE_BYTES = 2 << 20

TextFunction = Callable[[pa.LargeStringArray], Sequence[pa.Array]]


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size so that each worker loads it once for all its tasks.

    A plain broadcast pickles classes by reference and fails on executors that cannot import them.
    """
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))


def build_and_broadcast(spark: SparkSession, build: Callable[[], object]) -> Broadcast:
    """Build and broadcast an executor-only model, then free the driver memory used to build it."""
    model_broadcast = broadcast_with_code(spark, build())
    gc.collect()
    release_memory()
    return model_broadcast


def release_memory() -> None:
    """Return freed memory to the OS; Arrow and glibc would otherwise hold it until process exit."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


class _PickleByValueWrapper:
    """Serializes the wrapped object with cloudpickle and unpickles as that object."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def text_or_empty(column: str = "text") -> Column:
    """Normalize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def map_texts(docs: DataFrame, func: TextFunction, columns: str) -> DataFrame:
    """Return ``doc_id`` and the ``columns`` that ``func`` computes from each row's text.

    ``func`` receives whole texts in slices of about ``SLICE_BYTES``. No shuffle is needed.
    """
    schema = StructType([docs.select("doc_id").schema[0], *StructType.fromDDL(columns)])
    names = schema.names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches):
            yield pa.record_batch([batch["doc_id"], *func(texts)], names=names)

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        map_partition, schema
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.LargeStringArray]]:
    """Yield batch slices of about ``SLICE_BYTES`` with their texts, split at row boundaries.

    Unused memory is released after the last slice, because Python workers are reused across tasks.
    """
    for batch in batches:
        texts = batch["text"].cast(pa.large_string())
        text_offsets = get_text_buffers(texts)[1][:-1]
        boundaries = np.flatnonzero(np.diff(text_offsets // SLICE_BYTES, prepend=-1))
        for start, end in pairwise([*boundaries, len(batch)]):
            yield batch[start:end], texts[start:end]
    release_memory()


def get_text_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets that delimit them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    columns: str,
) -> DataFrame:
    """Apply ``func`` to each group. Keys must be integers, and the caller must bound group sizes.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch, and Spark does
    not coalesce partitions that are small in bytes but expensive to process.
    """
    names = StructType.fromDDL(columns).names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, keys):
            if groups:
                results = zip(*map(func, groups))
                yield pa.record_batch(
                    [np.concatenate(parts) for parts in results], names=names
                )

    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys).mapInArrow(map_partition, columns)


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[list[pa.RecordBatch]]:
    """Yield the complete groups in each key-sorted batch, carrying the last group over."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_values = np.column_stack([rows[name] for name in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        groups = [
            rows[start:end] for start, end in pairwise([0, *boundaries, len(rows)])
        ]
        pending = [groups.pop()]
        yield groups
    yield pending
