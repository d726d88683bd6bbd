"""Feeds of many files, and tables that are read while they are replaced."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from saleboard.plans import intake
from saleboard.sinks import snapshots
from saleboard.sources.tables import SchemaMismatch, read_lots
from tests.conftest import lots_frame
from tests.test_runs_and_feeds import sold


def jobs_during(spark, group, run):
    spark.sparkContext.setJobGroup(group, group)
    try:
        run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_the_footers_of_many_files_take_one_job(spark, scratch):
    rows = lots_frame(spark, [sold(i, "A", 1, 1) for i in range(120)])
    rows.repartition(120, "lot_id").write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/many")
    rows.limit(1).write.parquet(f"{scratch}/one")
    assert jobs_during(spark, "many", lambda: read_lots(spark, f"{scratch}/many")) <= jobs_during(spark, "one", lambda: read_lots(spark, f"{scratch}/one")) + 4
    assert read_lots(spark, f"{scratch}/many").count() == 120
    rows.drop("grade").limit(1).coalesce(1).write.mode("append").parquet(f"{scratch}/many")
    with pytest.raises(SchemaMismatch, match=r"part-.*parquet\): column 'grade' is missing"):
        read_lots(spark, f"{scratch}/many")


def test_files_are_taken_in_once_and_faulty_ones_are_named(spark, scratch, monkeypatch):
    feed, store = f"{scratch}/feed", f"{scratch}/store"
    lots_frame(spark, [sold(1, "A", 1, 1), sold(1, "A", 1, 1)]).coalesce(1).write.parquet(feed)
    lots_frame(spark, [sold(2, "B", 1, 1)]).drop("value", "grade").coalesce(1).write.mode("append").parquet(feed)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:  # the rows are stored, but not yet recorded
        patch.setattr(intake, "append_rows", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            intake.take_in_files(spark, feed, store)
    assert intake.stored_lots(spark, store).isEmpty()
    for _ in range(2):
        seen = intake.take_in_files(spark, feed, store)
        assert sorted((r.lots, r.problems, r.accepted) for r in seen.collect()) == [(1, ["missing:grade", "missing:value"], False), (2, [], True)]
        assert [r.lot_id for r in intake.stored_lots(spark, store).collect()] == [1, 1]
    more = lots_frame(spark, [sold(3, "C", 1, 1)]).withColumn("note", F.lit("x"))
    more.coalesce(1).write.mode("append").parquet(feed)
    lots_frame(spark, [sold(4, "C", 1, 1)]).withColumn("season", F.lit("2025")).coalesce(1).write.mode("append").parquet(feed)
    seen = intake.take_in_files(spark, feed, store)
    assert sorted(map(str, (r.problems for r in seen.collect()))) == ["['missing:grade', 'missing:value']", "['type:season']", "[]", "[]"]
    assert sorted(r.lot_id for r in intake.stored_lots(spark, store).collect()) == [1, 1, 3]


def test_readers_see_the_last_whole_version(spark, scratch):
    path = f"{scratch}/table"
    assert snapshots.read_newest(spark, path, "id long").isEmpty()
    writer = snapshots.SnapshotWriter(path)
    writer.write(spark.range(3), 9)
    reader = snapshots.read_newest(spark, path, "id long")
    broken = spark.range(5).withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("lost"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="lost"):
        writer.write(broken, 10)
    assert snapshots.read_newest(spark, path, "id long").count() == 3
    for n in (11, 12):
        writer.write(spark.range(n), n)
    assert snapshots.read_newest(spark, path, "id long").count() == 12
    assert reader.count() == 3  # the older version is still there
    for n in range(13, 17):
        writer.write(spark.range(n), n)
    assert len(writer.made) == snapshots.KEPT
