"""Layer jobs on folders: reruns, marks, snapshots, audit records, quality reports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.context import RunContext
from strata.plans import layers as jobs
from strata.plans.layers import LayerPaths
from strata.sources import layers
from strata.sources.workspace import new_workspace
from tests.helpers import change, feed

RUN1 = RunContext.at("run-1", "2024-03-10T00:00:00Z", "2024-03-10")
RUN2 = RunContext.at("run-2", "2024-03-11T00:00:00Z", "2024-03-11")


@pytest.fixture
def paths(spark):
    return LayerPaths(new_workspace(spark, "test"))


def test_first_run_loads_all_and_rerun_appends_nothing(spark, paths):
    raw = feed(spark, [change(user="a"), change(user="b", updated_at="2024-03-01T11:00:00Z")])
    assert jobs.bronze_ingest(spark, raw, paths, RUN1).count() == 2
    assert jobs.bronze_ingest(spark, raw, paths, RUN2).count() == 0
    assert layers.read_layer(spark, paths.bronze).count() == 2


def test_change_time_mark_takes_late_updates_event_time_mark_does_not(spark, paths):
    first = feed(spark, [change(user="a", timestamp="2024-03-05T00:00:00Z")])
    late = feed(spark, [change(user="b", op="U", timestamp="2024-03-01T00:00:00Z", updated_at="2024-03-06T00:00:00Z")])
    jobs.bronze_ingest(spark, first, paths, RUN1)
    assert jobs.bronze_ingest(spark, late, paths, RUN2).count() == 1
    other = LayerPaths(new_workspace(spark, "test"))
    jobs.bronze_ingest(spark, first, other, RUN1, mark_on=jobs.MARK_ON_EVENT_TIME)
    assert jobs.bronze_ingest(spark, late, other, RUN2, mark_on=jobs.MARK_ON_EVENT_TIME).count() == 0


def test_lookback_recovers_straggler_once(spark, paths):
    jobs.bronze_ingest(spark, feed(spark, [change(user="a", updated_at="2024-03-05T00:00:00Z")]), paths, RUN1)
    straggler = feed(spark, [change(user="s", updated_at="2024-03-05T00:00:00Z"),
                             change(user="a", updated_at="2024-03-05T00:00:00Z")])
    week = dt.timedelta(days=3)
    assert jobs.bronze_ingest(spark, straggler, paths, RUN2, lookback=week).count() == 1
    assert jobs.bronze_ingest(spark, straggler, paths, RUN2, lookback=week).count() == 1  # still only the first append
    assert layers.read_layer(spark, paths.bronze).count() == 2


def test_unreadable_bronze_is_an_error_not_a_reload(spark, paths):
    os.makedirs(paths.bronze.replace("file:", ""), exist_ok=True)
    with open(os.path.join(paths.bronze.replace("file:", ""), "part-broken.parquet"), "w") as fh:
        fh.write("not parquet")  # deliberately corrupted file, made up for the test
    with pytest.raises(Exception):
        jobs.bronze_ingest(spark, feed(spark, [change()]), paths, RUN1)


def test_rebuild_removes_partition_emptied_by_delete(spark, paths):
    jobs.bronze_ingest(spark, feed(spark, [change(user="a", timestamp="2024-03-01T10:00:00Z"),
                                           change(user="b", timestamp="2024-03-02T10:00:00Z")]), paths, RUN1)
    jobs.silver_rebuild(spark, paths)
    deletion = feed(spark, [change(user="b", timestamp="2024-03-02T10:00:00Z", op="D", updated_at="2024-03-03T00:00:00Z")])
    jobs.bronze_ingest(spark, deletion, paths, RUN2)
    silver = jobs.silver_rebuild(spark, paths)
    assert [r["user_id"] for r in silver.collect()] == ["a"]
    folder = os.path.join(paths.silver.replace("file:", ""), "event_type=click")
    assert sorted(os.listdir(folder)) == ["event_date=2024-03-01"]


def test_gold_reruns_replace_only_their_day_and_append_audit(spark, paths):
    jobs.bronze_ingest(spark, feed(spark, [change(user="a"), change(user="v", event_type="view")]), paths, RUN1)
    jobs.silver_rebuild(spark, paths)
    jobs.gold_features(spark, paths, RUN1)
    jobs.gold_features(spark, paths, RUN1)
    jobs.gold_features(spark, paths, RUN2)
    gold = jobs.read_gold(spark, paths)
    assert gold.groupBy("training_date").count().count() == 2
    assert gold.count() == 4
    viewer = gold.where((F.col("user_id") == "v") & (F.col("training_date") == dt.date(2024, 3, 10))).first()
    assert viewer["click_count"] == 0 and viewer["purchase_count"] == 0
    audit = jobs.read_audit(spark, paths).collect()
    assert len(audit) == 3
    assert {a["rows_in"] for a in audit} == {2} and {a["status"] for a in audit} == {"SUCCESS"}


def test_recency_counts_calendar_days(spark, paths):
    rows = [change(user="late", timestamp="2024-03-09T23:59:00Z"), change(user="future", timestamp="2024-03-12T00:00:00Z")]
    jobs.bronze_ingest(spark, feed(spark, rows), paths, RUN1)
    jobs.silver_rebuild(spark, paths)
    got = {r["user_id"]: r["days_since_last_event"] for r in jobs.gold_features(spark, paths, RUN1).collect()}
    assert got == {"late": 1, "future": -2}


def test_quality_gate_blocks_gold_only_when_on(spark, paths):
    expected = spark.createDataFrame([], schemas.LAYER_SCHEMAS)
    raw = feed(spark, [change(user="a", timestamp="junk", updated_at="2024-03-01T00:00:00Z")])
    with pytest.raises(jobs.QualityGateError):
        jobs.daily_run(spark, raw, expected, paths, RUN1, gate_on_quality=True)
    other = LayerPaths(new_workspace(spark, "test"))
    assert jobs.daily_run(spark, raw, expected, other, RUN1).count() == 1


def test_resume_takes_up_unprocessed_files_once(spark, paths):
    from strata.plans.jobs import resume_ingest

    raw = feed(spark, [change(user="a", batch_file="raw/1.json"), change(user="b", batch_file="raw/2.json"),
                       change(user="c", batch_file="raw/3.json")])
    runs = spark.createDataFrame(
        [("r1", "bronze_ingest", "SUCCESS", ["raw/1.json"]), ("r2", "bronze_ingest", "FAILED", ["raw/2.json"])],
        "run_id string, job_name string, status string, files array<string>",
    ).select(*[F.col(f.name) if f.name in ("run_id", "job_name", "status", "files")
               else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.INGEST_RUNS.fields])
    first = resume_ingest(spark, raw, runs, paths, RUN1)
    assert sorted(r["user_id"] for r in first.collect()) == ["b", "c"]
    assert resume_ingest(spark, raw, runs, paths, RUN2).count() == 0


def test_registering_again_changes_nothing(spark, paths):
    from strata.sources import catalog

    jobs.bronze_ingest(spark, feed(spark, [change(user="a"), change(user="b", timestamp="2024-03-02T10:00:00Z")]), paths, RUN1)
    jobs.silver_rebuild(spark, paths)
    name = jobs.register_layer(spark, paths, jobs.SILVER_TABLE, paths.silver, schemas.SILVER_PARTITIONS)
    before = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect())
    catalog.register_partitioned_table(spark, jobs.DATABASE, jobs.SILVER_TABLE, paths.silver, schemas.SILVER_PARTITIONS)
    after = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect())
    assert before == after and len(after) == 2
    assert spark.table(name).count() == 2


def test_daily_rerun_same_day(spark, paths):
    expected = spark.createDataFrame([], schemas.LAYER_SCHEMAS)
    raw = feed(spark, [change(user="a"), change(user="b", event_type="purchase", amount=2.0)])
    first = jobs.daily_run(spark, raw, expected, paths, RUN1).count()
    bronze_rows = layers.read_layer(spark, paths.bronze).count()
    second = jobs.daily_run(spark, raw, expected, paths, RUN1).count()
    assert first == second == 2
    assert layers.read_layer(spark, paths.bronze).count() == bronze_rows
    assert jobs.read_gold(spark, paths).count() == 2
    assert len(jobs.read_audit(spark, paths).collect()) == 2
    assert spark.read.json(paths.quality).count() == 1


def test_failed_gold_run_appends_failed_record(spark, paths):
    jobs.bronze_ingest(spark, feed(spark, [change(user="a")]), paths, RUN1)
    jobs.silver_rebuild(spark, paths)
    gold_dir = paths.gold.replace("file:", "")
    os.makedirs(os.path.dirname(gold_dir), exist_ok=True)
    with open(gold_dir, "w") as fh:
        fh.write("a file where the Gold folder should be")  # made up for the test: blocks the write
    with pytest.raises(Exception):
        jobs.gold_features(spark, paths, RUN1)
    records = jobs.read_audit(spark, paths).collect()
    assert [(r["status"], r["rows_out"]) for r in records] == [("FAILED", None)]
