"""Assign records to shards using weighted rendezvous hashing.

Each shard scores a record by hashing the record key with the shard id. Scores are exponentially distributed with
the shard weight as the rate, and the record goes to the shard with the lowest score, so shard sizes are
proportional to their weights. Scores are independent across shards: adding a shard only moves records into that
shard, and retiring one (weight 0) only moves that shard's records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domuscope.llm.sequences import with_shuffled_offset

_MAX_UNROLLED = 32


def shard_for_key(key: Column, shards: int | Sequence[float], seed: int = 0) -> Column:
    """Return the zero-based shard id for ``key``. ``shards`` is a shard count or a sequence of shard weights.

    Keys are hashed as strings, so 7 maps to the same shard regardless of type. Null is treated as a regular key.
    """
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        key_hash = F.xxhash64(F.lit(seed), shard, key.cast("string"))
        uniform = (F.shiftrightunsigned(key_hash, 12) + 0.5) / float(1 << 52)
        score = F.when(weight > 0, -F.log(uniform) / weight).otherwise(math.inf)
        return F.struct(score.alias("wait"), shard.alias("shard"))

    # Unrolled expressions benefit from whole-stage codegen, but large shard counts need a loop instead.
    if len(weights) <= _MAX_UNROLLED:
        scores = F.array(
            *[
                score_shard(F.lit(weight), F.lit(shard))
                for shard, weight in enumerate(weights)
            ]
        )
    else:
        scores = F.transform(F.lit(weights), score_shard)
    return F.array_min(scores)["shard"]


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[float],
    key_col: str = "doc_id",
    shuffle_by: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard), replacing existing columns of those names.

    Slots are contiguous from 0, ordered by a hash of the key and the ``shuffle_by`` columns. Set ``shuffle_by``
    for skewed keys: it spreads rows that share a key across the shard's slots, and therefore across tasks.
    Every row is assigned, regardless of content. Rows with the same key (including null) share a shard, and
    duplicate rows get adjacent slots. Empty input produces empty output.
    """
    sharded_df = df.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        F.col(key_col).alias("key"),
        shard_for_key(F.col(key_col), shards, seed).alias("shard"),
        F.xxhash64(F.lit(seed), key_col, *shuffle_by).alias("position"),
    )
    offsets_df = with_shuffled_offset(
        sharded_df, ["shard"], F.col("position"), F.lit(1), ties=["key"]
    )
    return offsets_df.select("row.*", "shard", F.col("offset").alias("slot"))


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory ``path`` and return one manifest row per file.

    Each shard gets a subdirectory of Parquet files, each holding up to ``rows_per_file`` consecutive slots in order.
    """
    (
        sharded_df.withColumn("part", F.floor(F.col("slot") / rows_per_file))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(str(path))
    )
    written_df = sharded_df.sparkSession.read.schema(
        "slot long, shard int, part long"
    ).parquet(str(path))
    by_file = written_df.groupBy(
        "shard", "part", F.col("_metadata.file_path").alias("file")
    )
    return by_file.agg(F.min("slot").alias("first_slot"), F.count("*").alias("n_rows"))
