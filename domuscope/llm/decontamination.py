"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only built-in functions.

Benchmark items are split into sliding windows of words, and each window is represented by its word shingles and their
offsets. A document span of the same length *contains* the window if enough of these shingles match at the same
offsets. By default all must match, which means an exact occurrence.

If ``n`` of a window's ``m`` shingles must match, then any ``m - n + 1`` of them include at least one match. Only that
many are joined with the corpus, choosing those with the lowest corpus frequency. Each match determines a candidate
start position. The candidate is discarded if the document is too short or the window would extend past either end,
and is otherwise verified against the actual words.

Only the benchmark side is moved. It is broadcast in bounded blocks, one at a time, so the search never shuffles
document text.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domuscope.llm.execution import stored, stores_result
from domuscope.llm.rows import row_key, unused_column_name
from domuscope.llm.sequences import merge_spans, spans_or_empty, total_span_length

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for matching benchmark text in documents.

    Attributes:
        window_words: Number of words per window. A shorter item forms a single window.
        shingle_words: Number of words per shingle. A shorter window forms a single shingle.
        threshold: Minimum fraction of a window's shingles that a document span must match.
        block_rows: Approximate maximum number of shingles per broadcast. A larger benchmark needs more corpus scans.
    """

    window_words: int = 10
    shingle_words: int = 3
    threshold: float = 1.0
    block_rows: int = 1_000_000

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.threshold <= 1
            and self.block_rows > 0
        ):
            raise ValueError(
                "shingles must fit into windows, threshold must lie in (0, 1], and blocks need rows"
            )


def words(text: Column) -> Column:
    """Tokenize text into words, lowercasing A to Z. Only non-alphanumeric ASCII characters are separators."""
    normalized = F.translate(
        F.coalesce(text, F.lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report the overlap of each row of ``docs`` with ``benchmark``, a table of ``item_id`` and ``text``.

    The result has the id, ``n_words``, the ``spans`` of word positions covered by matched windows (zero-based, end
    exclusive), their total length ``n_hit``, the sorted ids of the matched ``items``, and a ``contaminated`` flag.

    A document with null text or no words is uncontaminated, and such a benchmark item matches nothing. An item with a
    null id still matches but is not listed in ``items``. Texts are never truncated. Duplicate items count once;
    duplicate documents and those with a null id each get an output row. Other columns are ignored. An empty benchmark
    flags no documents, and empty ``docs`` produce an empty result.
    """
    overlaps = _find_overlaps(docs, benchmark, rule, id_col, text_col)
    n_words = F.size(words(F.col(text_col))).cast("long")
    word_counts = docs.select(
        row_key(id_col, text_col).alias("key"), n_words.alias("n_words")
    )
    return word_counts.join(overlaps, "key", "left").select(
        F.col("key.id").alias(id_col),
        "n_words",
        spans_or_empty("spans").alias("spans"),
        total_span_length(spans_or_empty("spans")).alias("n_hit"),
        F.coalesce("items", F.array().cast(overlaps.schema["items"].dataType)).alias(
            "items"
        ),
        F.col("spans").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`detect_contamination` flags and return the rest unchanged.

    Document text is shuffled only if more than ``rule.block_rows`` documents are contaminated.
    """
    key_col = unused_column_name(docs, "key")
    flagged_keys = stored(
        _find_overlaps(docs, benchmark, rule, id_col, text_col).select(
            F.col("key").alias(key_col)
        )
    )
    if flagged_keys.count() <= rule.block_rows:
        flagged_keys = F.broadcast(flagged_keys)
    return docs.join(
        flagged_keys, row_key(id_col, text_col) == F.col(key_col), "left_anti"
    )


@stores_result
def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the ``key``, ``spans`` and ``items`` of each contaminated document."""
    item_windows = stored(_build_benchmark_windows(benchmark, rule))
    shingles = stored(
        _explode_window_shingles(item_windows.select("window").distinct(), rule)
    )
    widths = [
        row[0] for row in shingles.select(_shingle_width(rule)).distinct().collect()
    ]
    tokenized_docs = docs.select(
        row_key(id_col, text_col).alias("key"), words(F.col(text_col)).alias("words")
    )
    doc_shingles = _explode_document_shingles(
        tokenized_docs, widths or [rule.shingle_words]
    )

    prefixes = stored(_select_prefix_shingles(shingles, doc_shingles, rule))
    hits = _join_in_blocks(
        doc_shingles,
        prefixes,
        rule.block_rows,
        lambda candidates: _verified(candidates, rule),
    )
    items = (
        hits.select("key", "window")
        .distinct()
        .join(item_windows, "window")
        .groupBy("key")
    )
    items = items.agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return merge_spans(hits.drop("window")).join(items, "key")


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - rule.window_words + 1, F.lit(1))
    )
    window = F.slice("words", F.col("start"), rule.window_words)
    return (
        items.withColumn("start", F.explode(starts))
        .select("item_id", window.alias("window"))
        .distinct()
    )


def _shingle_width(rule: ContaminationConfig) -> Column:
    return F.least(F.size("window"), F.lit(rule.shingle_words))


def _shingle_count(rule: ContaminationConfig) -> Column:
    return F.size("window") - _shingle_width(rule) + 1


def _min_matching_shingles(rule: ContaminationConfig) -> Column:
    return F.greatest(F.ceil(_shingle_count(rule) * rule.threshold - 1e-9), F.lit(1))


def _shingle_hash(words_col: str, start: str, width: int) -> Column:
    """Hash up to ``width`` words from ``start``, skipping positions past the end of the array."""
    return F.xxhash64(
        *[F.get(words_col, F.col(start) + offset) for offset in range(width)]
    )


def _explode_window_shingles(
    windows: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    exploded = windows.withColumn(
        "place", F.explode(F.sequence(F.lit(0), _shingle_count(rule) - 1))
    )
    return exploded.withColumn(
        "shingle", _shingle_hash("window", "place", rule.shingle_words)
    )


def _explode_document_shingles(
    tokenized_docs: DataFrame, widths: list[int]
) -> DataFrame:
    """Return one row per document, ``position`` and shingle width.

    The rows reference their document's ``words`` without copying it as long as they stay in one whole-stage codegen
    stage. Higher-order functions would end that stage, so they are avoided from here until the hits are verified.
    """
    positions = tokenized_docs.select(
        "key", "words", F.posexplode_outer("words").alias("position", "word")
    )
    hashes = [_shingle_hash("words", "position", width) for width in widths]
    return positions.withColumn(
        "shingle", F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]
    )


def _join_in_blocks(
    doc_shingles: DataFrame,
    shingles: DataFrame,
    block_rows: int,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Broadcast-join each block of ``shingles``, apply ``reduce_fn`` to its matches, and union the results.

    Each block runs as a separate job. A single plan would build all blocks and hold them in memory at once.
    """
    num_blocks = max(math.ceil(shingles.count() / block_rows), 1)
    block_id = F.pmod(F.xxhash64(*shingles.columns), F.lit(num_blocks))
    joins = (
        doc_shingles.join(F.broadcast(shingles.filter(block_id == i)), "shingle")
        for i in range(num_blocks)
    )
    return reduce(DataFrame.union, [stored(reduce_fn(matches)) for matches in joins])


def _select_prefix_shingles(
    shingles: DataFrame, doc_shingles: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Select each window's rarest shingles, at least one of which must match. Omit those absent from the corpus."""
    hashes = stored(shingles.select("shingle").distinct())
    counts = _join_in_blocks(
        doc_shingles,
        hashes,
        rule.block_rows,
        lambda matches: matches.groupBy("shingle").count(),
    )
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "shingle", "place"
    )
    ranked = shingles.join(counts, "shingle", "left").withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    in_prefix = F.col("rank") <= _shingle_count(rule) - _min_matching_shingles(rule) + 1
    return ranked.filter(in_prefix & F.col("count").isNotNull()).select(
        "shingle", "window", "place"
    )


def _verified(candidates: DataFrame, rule: ContaminationConfig) -> DataFrame:
    start = F.col("position") - F.col("place")
    length = F.size("window")
    width = _shingle_width(rule)
    in_bounds = (
        (length <= F.size("words")) & (start >= 0) & (start + length <= F.size("words"))
    )
    slice_start = F.greatest(start, F.lit(0)) + 1

    def has_shingle(offset: int) -> Column:
        is_match = F.slice("words", slice_start + offset, width) == F.slice(
            "window", offset + 1, width
        )
        return ((offset < _shingle_count(rule)) & is_match).cast("int")

    if rule.threshold == 1:
        contained = F.slice("words", slice_start, length) == F.col("window")
    else:
        contained = sum(
            map(has_shingle, range(rule.window_words - rule.shingle_words + 1))
        ) >= _min_matching_shingles(rule)
    hits = candidates.filter(in_bounds & contained)
    return hits.select(
        "key", "window", start.alias("start"), (start + length).alias("end")
    )
