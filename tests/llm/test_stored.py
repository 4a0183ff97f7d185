"""Stored steps keep no shuffle files, and texts that no join needs are dropped where they are read."""

import time

import pyarrow as pa

from prlens.llm import stored as steps


def shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in blocks.getAllBlocks().mkString(" ").split() if name.startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, release = shuffle_files(spark), spark.conf.get(*steps.RELEASE, None)
    rows = steps.stored(spark.range(1000).repartition(4, "id"))
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert rows.count() == 1000
    assert spark.conf.get(*steps.RELEASE, None) == release


def test_texts_without_a_group_are_not_shuffled(spark, monkeypatch):
    rows = steps.stored(spark.range(2000).selectExpr("id % 1000 AS key", "repeat(id, 9) AS text"))
    members = steps.stored(spark.range(10).selectExpr("id * 7 AS key", "id % 2 + 1 AS size"))
    plans, store = [], steps.stored
    monkeypatch.setattr(steps, "stored", lambda found: plans.append(
        found._jdf.queryExecution().optimizedPlan().toString()) or store(found))
    with steps.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        found = steps.stored_texts(rows, members)
    assert sorted(r.key for r in found.collect()) == sorted(2 * [7, 21, 35, 49, 63])
    assert "might_contain" in plans[0]


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "bytes"])

    rows = spark.range(0, 3000, 1, 1).selectExpr("repeat('abcd', 1000) AS text").mapInArrow(sizes, "n long, bytes long")
    got = steps.stored(rows, 1 << 20).collect()
    assert sum(r.n for r in got) == 3000
    assert max(r.bytes for r in got) < 2 << 20
