"""Prefilters that avoid shuffling an entire large table when a join needs only some of its keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from labcohort.operators.joins import null_safe_join
from labcohort.operators.sizing import (
    BROADCAST_BYTES,
    fits_broadcast,
    fits_one_task,
    limit,
)
from labcohort.storage.scratch import stage

_BLOCK_BITS = 12
# Each bitmap row holds a 64-bit word and its index.
_BITMAP_ROW_BYTES = 16


class IdPrefilter:
    """An id filter with no false negatives and as few false positives as a broadcast allows.

    Small id sets are matched exactly. Large sets are matched by blocks of consecutive ids, which
    works well for ids assigned chronologically. If the blocks are too large to broadcast, only
    their min/max range is applied. The range is always pushed down to the scan for file skipping.
    """

    def __init__(self, target_ids: DataFrame, id_col: str):
        self._bits = 0 if fits_one_task(target_ids) else _BLOCK_BITS
        # Id 0 is usually a sentinel for "none". It always passes, so it does not widen the range.
        ids = target_ids.filter(col(id_col) != 0)
        self._blocks = stage(
            ids.select(shiftright(id_col, self._bits)).toDF("_block").distinct()
        )
        self._first, self._last = self._blocks.agg(
            F.min("_block"), F.max("_block")
        ).first()

    def apply(self, df: DataFrame, key: str) -> DataFrame:
        """Drop rows of ``df`` whose ``key`` is definitely not a target id."""
        is_zero = col(key) == 0
        if self._first is None:
            return df.filter(is_zero)
        min_id = self._first << self._bits
        max_id = ((self._last + 1) << self._bits) - 1
        df = df.filter(is_zero | col(key).between(min_id, max_id))
        if not fits_broadcast(self._blocks):
            return df
        in_block = shiftright(key, self._bits) == col("_block")
        joined = df.join(broadcast(self._blocks), in_block, "left")
        return joined.filter(is_zero | isnotnull("_block")).drop("_block")


class KeyPrefilter:
    """A shuffle-free key filter with no false negatives and few false positives.

    ``target_keys`` must contain only the key columns, with the same names and types as in the
    DataFrame being filtered. Matching is null-safe. Small key sets are broadcast directly. Large
    sets are hashed into a bitmap (a single-hash Bloom filter) that always fits in a broadcast; its
    false positive rate rises as it fills up.
    """

    def __init__(self, target_keys: DataFrame):
        self._wanted, self._bitmap = target_keys, None
        if fits_broadcast(target_keys):
            return
        num_words = max(
            1, limit(target_keys.sparkSession, BROADCAST_BYTES) // _BITMAP_ROW_BYTES
        )
        bit_index = pmod(xxhash64(*target_keys.columns), lit(64 * num_words))
        word_index = shiftright(bit_index, 6)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
        )
        self._bitmap = stage(
            target_keys.groupBy(word_index.alias("_word")).agg(
                bit_or(bit_mask).alias("_bits")
            )
        )
        self._is_set = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(bit_mask) != 0
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be a target key."""
        return self._join(df, "left_semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the remaining rows, whose key is definitely not a target key."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self._bitmap is None:
            return null_safe_join(
                df, broadcast(self._wanted), self._wanted.columns, how
            )
        return df.join(broadcast(self._bitmap), self._is_set, how)
