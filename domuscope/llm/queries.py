"""Queries that run each corpus operator with standard settings on the tables in a data folder."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domuscope.llm.decontamination import detect_contamination
from domuscope.llm.embedding_dedup import near_duplicate_vectors
from domuscope.llm.html_text import extract_main_text
from domuscope.llm.language_id import train_language_model
from domuscope.llm.line_dedup import remove_repeated_lines
from domuscope.llm.minhash import MinHash, find_near_duplicates
from domuscope.llm.mixing import Source, Weights, mix_sources
from domuscope.llm.pii import find_personal_data
from domuscope.llm.sharding import assign_shards, shard_for_key
from domuscope.llm.substring_dedup import remove_repeated_passages
from domuscope.runtime import repartition_if_needed
from domuscope.sources.datasets import DataFolder

NUM_SHARDS = 8
_BASE_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data folder, repartitioning it across all cores if it has only a few files."""
    return repartition_if_needed(DataFolder(spark, data_dir).table(table_name))


def tiered_weights(sources: list[Source]) -> Weights:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, cycle((5, 2, 1))))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen passages removed, along with the removed spans."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select("doc_id", "text", "n_removed_chars", "removed")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        MinHash(shingle_words=3, threshold=0.85),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions_df = train_language_model(docs.filter("NOT held_out")).identify(docs)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement across eight shards, and its shard after scaling out to nine.

    ``size`` is the text length in bytes (0 for null) plus one separator byte. ``law`` records that shard assignment
    depends only on the key.
    """
    text = F.coalesce("text", F.lit(""))
    records_df = (
        DataFolder(spark, data_dir)
        .table("documents")
        .select(
            "doc_id",
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.lit("key").alias("law"),
        )
    )
    sharded_df = assign_shards(records_df, NUM_SHARDS, shuffle_by=["text_crc32"])
    return sharded_df.withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), NUM_SHARDS + 1)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix of at most three passes."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), tiered_weights
    ).usage()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines (three lines, 50 words or a whole text) and report their positions."""
    deduplicated_df = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select("doc_id", "text", "n_removed_lines", "removed")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, with a digest of the matched items."""
    contamination_df = detect_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        DataFolder(spark, data_dir).table("benchmark"),
    )
    digest = F.sha2(
        F.array_join(F.sort_array(F.col("items").cast("array<string>")), ","), 256
    )
    n_items = F.size("items").cast("long").alias("n_items")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_KINDS
        ],
        F.sha2(serialize_spans(filter_spans(*_BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("personal_data")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster within its label, at a cosine threshold of 0.98."""
    return near_duplicate_vectors(
        DataFolder(spark, data_dir).table("embeddings"), within="label"
    )
