import pytest
from pyspark.sql import functions as F

from domuscope.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.made_up import (
    collect_sorted_by_id,
    has_conflicting_columns,
    make_edge_case_documents,
)


def key():
    return F.col("id")


def test_shard_sizes_are_proportional_to_weights(spark):
    shards = (
        spark.range(40_000)
        .select(shard_for_key(key(), [1, 0, 2, 5]).alias("shard"))
        .toPandas()["shard"]
    )
    assert shards.value_counts(normalize=True).to_dict() == pytest.approx(
        {0: 1 / 8, 2: 2 / 8, 3: 5 / 8}, abs=0.01
    )


@pytest.mark.parametrize("count", [8, 32])
def test_adding_shard_moves_proportional_share_to_new_shard_only(spark, count):
    assignments = (
        spark.range(20_000)
        .select(shard_for_key(key(), count), shard_for_key(key(), count + 1))
        .toDF("old", "new")
        .toPandas()
    )
    moved = assignments[assignments.old != assignments.new]
    assert set(moved.new) == {count}
    assert len(moved) / len(assignments) == pytest.approx(1 / (count + 1), rel=0.15)


def test_removing_shard_reassigns_only_its_keys_regardless_of_key_type(spark):
    before = shard_for_key(key(), 3)
    after = shard_for_key(key().cast("string"), [1, 0, 1])
    assert spark.range(2_000).where((before != after) != (before == 1)).isEmpty()


@pytest.mark.parametrize("shards", [0, [], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        shard_for_key(key(), shards)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, configure):
    docs = spark.range(3_000).toDF("doc_id")
    sharded_rows = collect_sorted_by_id(assign_shards(docs, 3))
    for shard in range(3):
        slots = sorted(row.slot for row in sharded_rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    configure({"spark.sql.shuffle.partitions": "37"})
    assert collect_sorted_by_id(assign_shards(docs.repartition(5), 3)) == sharded_rows


def test_writes_all_rows_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(spark.range(500).toDF("doc_id"), 2)
    files = write_shards(sharded_df, tmp_path / "shards", rows_per_file=100).collect()
    assert sum(file.n_rows for file in files) == 500
    for file in files:
        slots = [row.slot for row in spark.read.parquet(file.file).collect()]
        assert slots == list(range(100 * file.part, 100 * file.part + file.n_rows))
    assert collect_sorted_by_id(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    ) == collect_sorted_by_id(sharded_df)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows = collect_sorted_by_id(
        assign_shards(docs.withColumn("shard", docs.lang), 2, shuffle_by=["text"])
    )
    assert [row.text for row in rows] == [
        row.text for row in collect_sorted_by_id(docs)
    ]
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert rows[5].shard == rows[6].shard and abs(rows[5].slot - rows[6].slot) == 1
    assert has_conflicting_columns(rows)
    assert assign_shards(docs.limit(0), 2).count() == 0
