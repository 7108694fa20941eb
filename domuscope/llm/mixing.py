"""Mixes sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled on every pass, concatenated up to the source's target word count and split
into fixed-size blocks. The schedule has one slot per block. Slots take successive points of the van der Corput
sequence, and the cumulative weights map each point to a source. A source's n-th slot is then joined with its n-th
block. As a result, any contiguous range of the schedule approximates the weights, not just the whole schedule.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domuscope.llm.execution import stored
from domuscope.llm.rows import repeat_rows, row_key
from domuscope.llm.sequences import with_shuffled_offset

Source = str | None
Weights = Mapping[Source, float]

MAX_SOURCES = 100_000
_LOOKUP_CELLS = 4_096


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_passes: float
) -> list[float]:
    """Allocate ``total`` by weight, capping each source at ``max_passes`` times its size and redistributing the excess."""
    caps = [Fraction(max_passes) * size for size in sizes]
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    targets = [0.0] * len(sizes)
    remaining_words = Fraction(total)
    remaining_weight = sum(nonzero_weights.values())
    for i in sorted(nonzero_weights, key=lambda i: caps[i] / nonzero_weights[i]):
        target = min(caps[i], remaining_words * nonzero_weights[i] / remaining_weight)
        targets[i], remaining_words, remaining_weight = (
            float(target),
            remaining_words - target,
            remaining_weight - nonzero_weights[i],
        )
    return targets


def build_interleave_schedule(spark: SparkSession, quotas: Sequence[int]) -> DataFrame:
    """Return zero-based slots, each with its ``source_no`` and its rank within that source as ``block``.

    Scaled to integers, the first ``2 ** bits`` van der Corput points are a permutation of ``range(2 ** bits)``. Each
    source is assigned a contiguous range as long as its quota, so it gets exactly that many slots. Points outside
    all ranges are skipped.
    """
    n_slots = sum(quotas)
    bits = max(n_slots - 1, 1).bit_length()
    seq_index, point = F.col("id"), F.col("point")

    def count_earlier_points_below(bound: Column) -> Column:
        # Each set bit of the sequence index corresponds to a run of earlier indices with evenly spaced points.
        def count_in_run(bit: int) -> Column:
            spacing = 1 << (bits - bit)
            return F.shiftright(
                bound - point.bitwiseAND(spacing // 2 - 1) + (spacing - 1), bits - bit
            )

        return sum(
            F.getbit(seq_index, F.lit(bit)) * count_in_run(bit) for bit in range(bits)
        )

    cell_bits = max(bits - _LOOKUP_CELLS.bit_length() + 1, 0)
    range_rows, low = [], 0
    for source_no, quota in enumerate(quotas):
        cells = (
            range(low >> cell_bits, ((low + quota - 1) >> cell_bits) + 1)
            if quota
            else ()
        )
        range_rows += [(cell, source_no, low, low + quota) for cell in cells]
        low += quota
    ranges_df = spark.createDataFrame(
        range_rows, "cell long, source_no int, low long, high long"
    )

    bit_reversed = sum(
        F.shiftleft(F.getbit(seq_index, F.lit(bit)).cast("long"), bits - 1 - bit)
        for bit in range(bits)
    )
    points_df = spark.range(
        1 << bits,
        numPartitions=max(spark.sparkContext.defaultParallelism, n_slots >> 22),
    )
    points_df = points_df.withColumn("point", bit_reversed).withColumn(
        "cell", F.shiftright(point, cell_bits)
    )
    rank = count_earlier_points_below(F.col("high")) - count_earlier_points_below(
        F.col("low")
    )
    slots_df = points_df.join(F.broadcast(ranges_df), "cell").filter(
        "low <= point AND point < high"
    )
    return slots_df.select(
        count_earlier_points_below(F.lit(n_slots)).alias("slot"),
        "source_no",
        rank.alias("block"),
    )


@dataclass(frozen=True)
class Mix:
    """The result of :func:`mix_sources`, exposed as three DataFrame views."""

    _docs: DataFrame
    _columns: tuple[str, str, str]
    _sized: DataFrame
    _pieces: DataFrame

    def pieces(self) -> DataFrame:
        """Return the document segments in each ``slot``: ``n_words`` from ``first_word``, placed at ``position``."""
        doc_id = F.col("key.id").alias(self._columns[0])
        return self._pieces.select(
            "slot", "position", "source", doc_id, "pass_no", "first_word", "n_words"
        )

    def usage(self) -> DataFrame:
        """Return each row's id, ``source``, ``size``, ``source_size``, ``target`` and number of words ``taken``."""
        doc_id = F.col("key.id").alias(self._columns[0])
        return self._usage().select(
            doc_id, "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the input rows, repeated once per use. A truncated use counts if it covers at least half the words."""
        repeat_count = F.sum(F.floor(F.col("taken") / F.col("size") + 0.5)).alias(
            "times"
        )
        counts_df = self._usage().filter("taken > 0").groupBy("key").agg(repeat_count)
        return repeat_rows(
            self._docs, row_key(*self._columns), counts_df, self._columns[1]
        )

    def _usage(self) -> DataFrame:
        sampled_words_df = self._pieces.groupBy("serial").agg(
            F.sum("n_words").alias("taken")
        )
        return self._sized.join(sampled_words_df, "serial", "left").fillna(0, "taken")


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    total_share: float = 1.0,
    max_passes: float = 3,
    block_words: int = 1_024,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Plan a mix with ``total_share`` times the word count of ``docs``. Each source meets its word target exactly.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the list of sources (sorted
    by code point, null last). Sources without a weight are excluded. No document is used more than ``max_passes``
    times, rounded up; if the sources cannot supply the total within that limit, the mix is smaller. More than
    ``MAX_SOURCES`` sources raise a ``ValueError``.

    Null is treated as a regular source. A null or empty text has size 0 and is never sampled, and a long text spans
    multiple blocks. Duplicate rows and rows with a null id count as separate documents. The result depends on
    ``seed`` and row content, not on row order or partitioning. Empty input gives an empty mix.
    """
    if block_words < 1 or min(total_share, max_passes) < 0:
        raise ValueError(
            "block_words must be positive, and total_share and max_passes must not be negative"
        )
    columns = (id_col, text_col, source_col)
    doc_sizes_df = docs.select(
        row_key(*columns).alias("key"),
        F.monotonically_increasing_id().alias("twin"),
        F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"),
    )
    doc_sizes_df = stored(doc_sizes_df).withColumn("serial", F.struct("key", "twin"))
    sizes = _collect_source_sizes(doc_sizes_df)
    weights = weights(list(sizes)) if callable(weights) else weights
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    total = total_share * sum(sizes.values())
    targets = compute_capped_targets(
        list(sizes.values()),
        [weights.get(name, 0) for name in sizes],
        total,
        max_passes,
    )

    spark = docs.sparkSession
    source_rows = [
        (name, i, sizes[name], targets[i], round(targets[i]))
        for i, name in enumerate(sizes)
    ]
    sources_df = spark.createDataFrame(
        source_rows,
        "name string, source_no int, source_size long, target double, words long",
    )
    doc_targets_df = doc_sizes_df.join(
        F.broadcast(sources_df), F.col("source").eqNullSafe(F.col("name"))
    )
    slots_df = build_interleave_schedule(
        spark, [-(-round(target) // block_words) for target in targets]
    )
    return Mix(
        docs,
        columns,
        doc_targets_df,
        _split_into_blocks(doc_targets_df, block_words, seed).join(
            slots_df, ["source_no", "block"]
        ),
    )


def _collect_source_sizes(doc_sizes_df: DataFrame) -> dict[Source, int]:
    sizes = dict(
        doc_sizes_df.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return {
        name: sizes[name]
        for name in sorted(sizes, key=lambda name: (name is None, name))
    }


def _split_into_blocks(
    doc_targets_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents at the ``block`` boundaries of their source's word stream, returning one row per segment."""
    last_pass = F.expr("(words - 1) DIV source_size").cast("int")
    doc_passes_df = doc_targets_df.filter("size > 0 AND words > 0").withColumn(
        "pass_no", F.explode(F.sequence(F.lit(0), last_pass))
    )
    shuffle_key = F.xxhash64(F.lit(seed), "pass_no", "key")
    segments_df = (
        with_shuffled_offset(
            doc_passes_df,
            ["source_no", "pass_no"],
            shuffle_key,
            F.col("size"),
            ties=["serial"],
        )
        .withColumn("start", F.col("pass_no") * F.col("source_size") + F.col("offset"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), "words"))
        .filter("start < end")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(start DIV {block_words}, (end - 1) DIV {block_words}))"
            ),
        )
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest("start", block_start)
    return segments_df.withColumns(
        {
            "position": segment_start - block_start,
            "first_word": segment_start - F.col("start"),
            "n_words": F.least("end", block_start + block_words) - segment_start,
        }
    )
