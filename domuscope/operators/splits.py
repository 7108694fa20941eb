"""Train/test splits that keep all rows with the same key in the same set."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.functions.hashing import is_held_out, seeded_hash
from domuscope.profiles import SEED, TEST_SHARE

_DIGITS_PER_PASS = 3
_HASH_DIGITS = 32


def mark_test_sales(
    df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for about ``test_share`` of the sales. Adding sales never reassigns existing ones."""
    return df.withColumn(C.IS_TEST, is_held_out(F.col(C.SALE), test_share, seed))


def get_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(C.IS_TEST))


def get_test_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col(C.IS_TEST))


def exact_holdout_predicate(
    keys_df: DataFrame,
    key_col: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    max_sorted: int = 10_000,
) -> Column:
    """Return a predicate that matches exactly ceil(``test_share`` * n) of the n distinct keys in ``keys_df``.

    Keys are selected in seeded hash order. To find the cutoff hash without a global sort, each pass
    counts keys by a hash prefix three digits longer and keeps only the bucket containing the cutoff,
    until that bucket has at most ``max_sorted`` keys. The predicate can then split any table with
    that key column, without a join.
    """
    key_hash = seeded_hash(F.col(key_col), seed)
    prefix = ""
    remaining = None
    bucket_size = math.inf
    while bucket_size > max_sorted and len(prefix) < _HASH_DIGITS:
        next_prefix = F.substring(key_hash, 1, len(prefix) + _DIGITS_PER_PASS)
        bucket_counts = sorted(
            keys_df.filter(key_hash.startswith(prefix))
            .groupBy(next_prefix)
            .count()
            .collect()
        )
        if remaining is None:
            remaining = math.ceil(
                Fraction(str(test_share)) * sum(count for _, count in bucket_counts)
            )
        if remaining == 0:
            return F.lit(False)
        for prefix, bucket_size in bucket_counts:
            if remaining <= bucket_size:
                break
            remaining -= bucket_size

    sort_key = F.struct(key_hash.alias("ticket"), F.col(key_col).alias("key"))
    sorted_bucket = (
        keys_df.filter(key_hash.startswith(prefix))
        .select(sort_key.alias("place"))
        .orderBy("place")
    )
    cutoff = sorted_bucket.limit(remaining).agg(F.max("place")).first()[0]
    return sort_key <= F.struct(
        F.lit(cutoff.ticket).alias("ticket"), F.lit(cutoff.key).alias("key")
    )
