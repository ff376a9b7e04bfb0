"""Bloom filter pruning for looking up a batch's keys in a large stored table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A batch's keys are broadcast as a Bloom filter of at most this many 64-bit words, regardless of key count or length.
# With 20 million keys, the false positive rate is still only about 5%.
BLOOM_FILTER_WORDS = 2_000_000
BLOOM_BITS_PER_KEY = 4


def candidates(
    stored: DataFrame,
    batch: DataFrame,
    key: str,
    filter_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Filter `stored` to the rows whose `key` may be in the batch, without shuffling it.

    The batch's key range enables Parquet file skipping when keys increase over time, and a Bloom filter prunes the
    remaining rows. There are no false negatives, but the caller's join must remove any false positives.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    bloom_filter, may_match = _build_bloom_filter(batch, key, filter_words)
    return stored.filter(F.col(key).between(min_key, max_key)).join(
        bloom_filter, may_match, "left_semi"
    )


def split_by_bloom_filter(
    df: DataFrame, batch: DataFrame, key: str, filter_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in the batch and rows that cannot match."""
    bloom_filter, may_match = _build_bloom_filter(batch, key, filter_words)
    return df.join(bloom_filter, may_match, "left_semi"), df.join(
        bloom_filter, may_match, "left_anti"
    )


def _build_bloom_filter(
    batch: DataFrame, key: str, filter_words: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of the batch's keys and the join condition that tests membership."""
    word_index = F.pmod(F.xxhash64(key), F.lit(filter_words))
    single_bits = (
        F.expr(f"shiftleft(1L, hash({key}) >> {6 * index})")
        for index in range(BLOOM_BITS_PER_KEY)
    )
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), single_bits)
    bloom_filter = batch.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bitmask).alias("filter_bits")
    )
    may_match = (word_index == F.col("filter_word")) & (
        bitmask.bitwiseAND(F.col("filter_bits")) == bitmask
    )
    return F.broadcast(bloom_filter), may_match
