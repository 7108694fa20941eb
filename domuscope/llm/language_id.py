"""Compression-based language identification: predicts the language whose context tree gives the shortest code."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domuscope.llm.execution import prepare_python_workers, stored, stores_result
from domuscope.llm.ppm import (
    MAX_ORDER,
    SYMBOL_BITS,
    ContextTree,
    CostTerms,
    iter_ngram_batches,
    suffix_mask,
)
from domuscope.llm.rows import left_join_by_key, unused_column_name, with_struct_fields
from domuscope.runtime import working_path, workspace

UNDETERMINED = "und"
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double>"
# Round cost terms to multiples of this many bits so that sums are order-independent and ties are preserved.
_COST_QUANTUM = 2.0**-26


@dataclass(frozen=True)
class CostTable:
    """Materialized code-length ``terms`` for a model too large for memory, applied one block at a time."""

    terms: DataFrame
    languages: list[str]
    blocks: int
    order: int

    @classmethod
    def of(
        cls,
        counts: DataFrame,
        ngrams_per_language: dict[str, int],
        order: int,
        block_size: int,
        path: str,
    ) -> "CostTable":
        """Build the table, giving each language a contiguous range so that each block spans few languages."""
        languages = sorted(ngrams_per_language)
        ends = np.cumsum(
            [ngrams_per_language[language] for language in languages]
        ).tolist()
        ranges = [
            (
                language,
                end - ngrams_per_language[language],
                ngrams_per_language[language],
            )
            for language, end in zip(languages, ends)
        ]
        ranges_df = counts.sparkSession.createDataFrame(
            ranges, "language string, offset long, size long"
        )
        block_id = F.floor(
            (F.col("offset") + F.pmod(F.xxhash64("context"), "size")) / block_size
        ).alias("block")
        terms = _compute_cost_terms(counts, order).join(
            F.broadcast(ranges_df), "language"
        )
        terms = terms.select(
            block_id, "language", "gram", "change", "escape"
        ).sortWithinPartitions("block")
        return cls(
            stored(terms, path), languages, (ends[-1] - 1) // block_size + 1, order
        )

    def with_verdict(
        self, docs: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        """Add the language prediction to ``docs`` as ``output_col``. Scans the texts once per block."""
        join_key = F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256))
        texts = docs.select(
            join_key.alias("key"), _scorable_bytes(text_col).alias("text")
        )
        return left_join_by_key(
            docs,
            join_key,
            stores_result(self._verdicts)(texts).withColumnRenamed(
                "verdict", output_col
            ),
        )

    def _verdicts(self, texts: DataFrame) -> DataFrame:
        languages = self.languages
        path_prefix = working_path(texts.sparkSession)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict(terms: pa.Array, byte_lengths: pa.Array) -> pa.Array:
            bits = (
                terms.flatten().to_numpy().reshape(-1, len(languages))
                + 8.0 * byte_lengths.to_numpy()[:, None]
            )
            return _predict_languages(languages, bits, byte_lengths.to_numpy())

        paths = [f"{path_prefix}-{block_id}" for block_id in range(self.blocks)]
        for block_id, path in enumerate(paths):
            self._apply_block(texts, block_id, path)
        return (
            texts.sparkSession.read.parquet(*paths)
            .distinct()
            .groupBy("key", "size", "language")
            .agg(F.sum("bits").alias("bits"))
            .groupBy("key", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("language", "bits")))[
                    "bits"
                ].alias("terms")
            )
            .select("key", predict("terms", "size").alias("verdict"))
        )

    def _apply_block(self, texts: DataFrame, block_id: int, path: str) -> None:
        """Write the ``bits`` that one block contributes per text and ``language`` index to ``path``."""
        terms_by_language = {
            self.languages.index(language): CostTerms(
                *(column.to_numpy() for column in group.columns), self.order
            )
            for language, group in _group_by_language(
                self.terms.where(F.col("block") == block_id).drop("block").toArrow()
            )
        }
        broadcast_terms = texts.sparkSession.sparkContext.broadcast(terms_by_language)

        @F.arrow_udf("array<struct<language: int, bits: double>>")
        def score_block(batch: pa.Array) -> pa.Array:
            language_ids = np.array(list(broadcast_terms.value), np.int32)
            bits = _compute_code_lengths(
                batch, list(broadcast_terms.value.values()), order
            )
            entries = pa.StructArray.from_arrays(
                [np.tile(language_ids, len(batch)), bits.ravel()], ["language", "bits"]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype=np.int32) * len(language_ids), entries
            )

        order = self.order
        byte_length = F.coalesce(F.length("text"), F.lit(0)).alias("size")
        stored(
            texts.select("key", byte_length, score_block("text").alias("added")).select(
                "key", "size", F.inline("added")
            ),
            path,
        )
        broadcast_terms.destroy()


def _compute_cost_terms(counts: DataFrame, order: int) -> DataFrame:
    """Add each n-gram's ``context`` and the ``escape`` and ``change`` costs that :class:`CostTerms` expects."""
    gram = F.col("gram")
    mass = F.col("mass")
    parent_mass = F.col("shorter_mass")
    suffixes = [
        F.when(gram > suffix_mask(size), gram.bitwiseAND(suffix_mask(size)))
        for size in range(order, -1, -1)
    ]
    context_window = Window.partitionBy("language", "context")
    ngrams = counts.withColumns(
        {"context": F.shiftright(gram, SYMBOL_BITS), "parent": F.coalesce(*suffixes)}
    )
    ngrams = ngrams.withColumn("mass", F.sum(F.col("count") + 1).over(context_window))
    parents = ngrams.selectExpr(
        "language", "gram AS parent", "count AS parent_count", "mass AS shorter_mass"
    )
    # The empty context backs off to a uniform distribution over the 256 byte values.
    joined = ngrams.join(parents, ["language", "parent"], "left").fillna(
        {"parent_count": 1, "shorter_mass": 256}
    )
    remaining_mass = F.greatest(
        parent_mass - F.sum("parent_count").over(context_window), F.lit(1)
    )
    escape = F.log2(
        mass / F.count("*").over(context_window) * remaining_mass / parent_mass
    )
    change = (
        F.log2(mass / F.col("count"))
        - escape
        - F.log2(parent_mass / F.col("parent_count"))
    )
    return joined.withColumns(
        {
            "escape": F.rint(escape / _COST_QUANTUM) * _COST_QUANTUM,
            "change": F.rint(change / _COST_QUANTUM) * _COST_QUANTUM,
        }
    )


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name, with contexts of up to ``order`` bytes.

    If the model is too large for memory, ``trees`` holds a pruned subset and documents are scored with ``table``.
    """

    trees: dict[str, ContextTree]
    order: int
    table: CostTable | None = None

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        order: int,
        max_grams: int = 4_000_000,
        path: str | None = None,
    ) -> "LanguageModel":
        """Build a model from the output of :func:`count_ngrams`, which may have been saved and reloaded.

        ``max_grams`` limits the n-grams held in memory and does not affect predictions. Above the limit, all
        n-grams are written to the new directory ``path`` in blocks of about that size, and each tree gets an
        equal quota for its most frequent n-grams.
        """
        ngrams_per_language = dict(counts.groupBy("language").count().collect())
        if sum(ngrams_per_language.values()) <= max_grams:
            return cls(_build_context_trees(counts, order), order)
        table = CostTable.of(
            counts,
            ngrams_per_language,
            order,
            max_grams,
            path or working_path(counts.sparkSession),
        )
        quota = max_grams // len(ngrams_per_language)
        # An n-gram is never more frequent than its parent, so pruning by count leaves no orphaned nodes.
        binned = counts.withColumn("grade", F.floor(4 * F.log2("count")))
        cumulative_window = Window.partitionBy("language").orderBy(F.desc("grade"))
        histogram = (
            binned.groupBy("language", "grade")
            .count()
            .withColumn("grams", F.sum("count").over(cumulative_window))
        )
        thresholds = (
            histogram.where(F.col("grams") <= quota)
            .groupBy("language")
            .agg(F.min("grade").alias("lowest"))
        )
        pruned_counts = (
            binned.join(stored(thresholds), "language")
            .where("grade >= lowest")
            .select(*counts.columns)
        )
        return cls(_build_context_trees(pruned_counts, order), order, table)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text (rows) under each in-memory tree (columns)."""
        return _compute_code_lengths(texts, list(self.trees.values()), self.order)

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to ``docs``, overwriting columns with those names.

        The score is the posterior probability of the predicted language over all languages plus a random-bytes
        baseline, so it is near 0 for a script not seen in training. Ties go to the first language by name.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
        Each prediction depends only on the row's full text, so duplicate rows get the same result. There is no
        shuffle unless the model has a ``table``, in which case predictions are joined back to the rows.
        """
        prediction_col = unused_column_name(docs, "verdict")
        return with_struct_fields(
            self._with_verdict(docs, text_col, prediction_col), F.col(prediction_col)
        ).drop(prediction_col)

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows, unchanged, for which :meth:`identify` predicts a language with at least ``min_score``.

        A model with no languages cannot score texts, so it drops only those without letters.
        """
        if not self.trees and not self.table:
            return docs.where(_has_letter(text_col))
        prediction_col = unused_column_name(docs, "verdict")
        is_identified = (F.col(prediction_col)["lang_pred"] != UNDETERMINED) & (
            F.col(prediction_col)["score"] >= min_score
        )
        return (
            self._with_verdict(docs, text_col, prediction_col)
            .where(is_identified)
            .drop(prediction_col)
        )

    def _with_verdict(
        self, docs: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        prepare_python_workers(docs.sparkSession)
        if self.table:
            return self.table.with_verdict(docs, text_col, output_col)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
            return _predict_languages(
                list(broadcast_model.value.trees),
                broadcast_model.value.code_lengths(texts),
                byte_lengths,
            )

        return docs.withColumn(output_col, predict(_scorable_bytes(text_col)))


def _group_by_language(ngrams: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    for language in sorted(ngrams["language"].unique().to_pylist()):
        yield language, ngrams.filter(pc.field("language") == language).drop_columns(
            "language"
        ).sort_by("gram")


def _build_context_trees(counts: DataFrame, order: int) -> dict[str, ContextTree]:
    return {
        language: ContextTree(
            group["gram"].to_numpy(), group["count"].to_numpy(), order
        )
        for language, group in _group_by_language(counts.toArrow())
    }


def _compute_code_lengths(
    texts: pa.Array, models: Sequence[ContextTree | CostTerms], order: int
) -> np.ndarray:
    bits = np.zeros((len(texts), len(models)))
    for ngrams, row_indices in iter_ngram_batches(texts, order):
        inverse, unique_ngrams = pd.factorize(ngrams, sort=True, size_hint=1 << 16)
        row_starts = np.flatnonzero(np.diff(row_indices, prepend=-1))
        for model_index, model in enumerate(models):
            bits[row_indices[row_starts], model_index] += np.add.reduceat(
                model.bits(unique_ngrams)[inverse], row_starts
            )
    return bits


def _predict_languages(
    languages: list[str], code_lengths: np.ndarray, byte_lengths: np.ndarray
) -> pa.StructArray:
    undetermined = (byte_lengths == 0) | (not languages)
    bits = np.column_stack([code_lengths, 8.0 * byte_lengths])
    best = np.where(undetermined, -1, bits[:, : max(len(languages), 1)].argmin(axis=1))
    likelihoods = np.exp2(bits.min(axis=1, keepdims=True) - bits)
    row_indices = np.arange(len(byte_lengths))
    fields = {
        "lang_pred": pa.array(
            np.array([*languages, UNDETERMINED], object)[best], pa.string()
        ),
        "score": pa.array(
            np.where(
                undetermined,
                0.0,
                likelihoods[row_indices, best] / likelihoods.sum(axis=1),
            )
        ),
        "bits_per_byte": pa.array(
            bits[row_indices, best] / np.maximum(byte_lengths, 1), mask=undetermined
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _scorable_bytes(text_col: str) -> Column:
    return F.when(_has_letter(text_col), F.col(text_col).cast("binary"))


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def count_ngrams(
    labelled_docs: DataFrame,
    order: int = 3,
    text_col: str = "text",
    label_col: str = "lang",
) -> DataFrame:
    """Return the ``count`` of each ``gram`` of up to ``order + 1`` bytes per ``language``, over the full texts.

    Rows with a null text or label are skipped, and duplicate rows are each counted. Counts are pre-aggregated
    within each task and shuffled by n-gram, so a dominant language does not cause skew.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                for ngrams, _ in iter_ngram_batches(
                    batch["text"].filter(pc.equal(batch["language"], language)), order
                ):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        [pa.repeat(language, len(counts)), unique_ngrams, counts],
                        column_names,
                    )

    prepare_python_workers(labelled_docs.sparkSession)
    column_names = ["language", "gram", "count"]
    texts = labelled_docs.select(
        F.col(label_col).cast("string"), F.col(text_col).cast("binary")
    ).toDF("language", "text")
    longest_ngram_counts = texts.dropna().mapInArrow(
        count_partition, "language string, gram long, count long"
    )
    gram = F.col("gram")
    total_count = F.sum("count").alias("count")
    suffixes = [
        F.when(gram > suffix_mask(size), gram.bitwiseAND(suffix_mask(size + 1)))
        for size in range(order + 1)
    ]
    return (
        longest_ngram_counts.groupBy("language", "gram")
        .agg(total_count)
        .select("language", F.explode(F.array(*suffixes)).alias("gram"), "count")
        .dropna()
        .groupBy("language", "gram")
        .agg(total_count)
    )


def train_language_model(
    labelled_docs: DataFrame,
    order: int = 3,
    max_grams: int = 4_000_000,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a model on all labelled rows. If there are none, the model has no languages."""
    path = working_path(labelled_docs.sparkSession)
    with workspace(labelled_docs.sparkSession):
        counts = stored(count_ngrams(labelled_docs, order, text_col, label_col))
        return LanguageModel.from_counts(counts, order, max_grams, path)
