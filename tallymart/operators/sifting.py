"""Prefilter a large table against many keys without a shuffle, using a blocked Bloom filter.

Each key sets a few bits in one word of the filter, which stays within Spark's broadcast threshold
regardless of the number of keys. A row whose bits are not all set cannot match any key. The
remaining rows may be false positives and still need an exact join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.names import get_unique_column_name
from tallymart.sizing import get_broadcast_threshold, fits_broadcast
from tallymart.sources.scratch import materialize_and_count

# Size of a 64-bit word plus its index.
_WORD_BYTES = 16
_BITS_PER_KEY = 2
# A word with this many bits set has too high a false positive rate to filter out most rows.
_SATURATED_WORD_BITS = 56


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches and definite non-matches on all columns of ``keys_df``.

    Matching is null-safe. All rows are candidates if the keys can be broadcast directly, or if
    they saturate the filter. ``keys_df`` is scanned once, and ``df`` once per output.
    """
    num_words = get_broadcast_threshold(df.sparkSession) // _WORD_BYTES
    if num_words <= 0 or fits_broadcast(keys_df):
        return df, df.limit(0)
    key_types = common_key_types(df, keys_df, keys_df.columns)
    key_hash = F.xxhash64(
        *(F.col(name).cast(dtype) for name, dtype in zip(keys_df.columns, key_types))
    )
    word_index = F.pmod(key_hash, F.lit(num_words))
    bitmask = _bloom_bitmask(key_hash)
    word_col = get_unique_column_name(df, "_word")
    bits_col = get_unique_column_name(df, "_bits")
    bloom_filter, saturated_count = materialize_and_count(
        keys_df.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(bitmask).alias(bits_col)
        ),
        where=F.bit_count(bits_col) >= _SATURATED_WORD_BITS,
    )
    if saturated_count > num_words / 2:
        return df, df.limit(0)
    might_contain = (word_index == F.col(word_col)) & (
        bitmask.bitwiseAND(F.col(bits_col)) == bitmask
    )
    broadcast_filter = F.broadcast(bloom_filter)
    return df.join(broadcast_filter, might_contain, "left_semi"), df.join(
        broadcast_filter, might_contain, "left_anti"
    )


def common_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return the types that join keys are coerced to for comparison, and must be hashed as."""
    return [dtype for _, dtype in left.select(*keys).union(right.select(*keys)).dtypes]


def _bloom_bitmask(key_hash: Column) -> Column:
    bit_positions = (
        F.shiftrightunsigned(key_hash, 58 - 6 * n) % 64 for n in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    masks = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
