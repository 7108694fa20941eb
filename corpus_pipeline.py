"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes a session, the previous stage's output, and the data folder. Input columns pass through unchanged,
texts are never truncated, and an empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from domuscope.llm.decontamination import drop_contaminated
from domuscope.llm.execution import stored
from domuscope.llm.language_id import train_language_model
from domuscope.llm.minhash import drop_near_duplicates
from domuscope.llm.mixing import mix_sources
from domuscope.llm.queries import NUM_SHARDS, read_corpus_table, tiered_weights
from domuscope.llm.sharding import assign_shards, write_shards
from domuscope.runtime import build_session, working_path, workspace
from domuscope.sources.datasets import DataFolder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the labelled languages with probability above 0.5.

    Null texts and texts without letters are dropped. Unlabelled documents and duplicate rows are classified as usual.
    """
    return train_language_model(docs).keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity of at least 0.8).

    Duplicate rows are reduced to one. Documents with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole of a shorter item.

    Matching depends only on the text, so null texts are kept and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, DataFolder(spark, sf_dir).table("benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) each source to match the weights, preserving the total word count.

    Documents are never split and keep their ids. Null is treated as a source of its own, texts with no words are
    dropped, and duplicate rows count separately.
    """
    return mix_sources(docs, tiered_weights).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` by id and a unique ``slot`` within it, overwriting columns with those names."""
    return assign_shards(docs, NUM_SHARDS, shuffle_by=["text"])


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = working_path(spark)
        with workspace(spark):
            docs = stored(stage(spark, docs, sf_dir), path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    shard_files = write_shards(run(build_session(), args.data), args.output)
    shard_files.groupBy("shard").sum("n_rows").orderBy("shard").show()


if __name__ == "__main__":
    main()
