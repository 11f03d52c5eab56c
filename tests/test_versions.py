"""Layers keep whole versions, also when a write stops halfway."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from strata.sources.layers import append_layer
from strata.sources.versions import VersionedLayer
from strata.sources.workspace import new_workspace

SCHEMA = StructType().add("id", LongType()).add("kind", StringType()).add("day", DateType())


def rows(spark, *values):
    return spark.createDataFrame(list(values), "id long, kind string, day string").withColumn("day", F.col("day").cast("date"))


def content(df):
    return sorted(((r.id, r.kind, str(r.day)) for r in df.collect()), key=str)


@pytest.fixture()
def open_layer(spark):
    path = new_workspace(spark, "versions-test")
    return lambda: VersionedLayer(spark, path, SCHEMA, ("kind", "day"))


def test_versions_parts_and_labels(spark, open_layer):
    layer = open_layer()
    assert layer.read().count() == 0 and layer.version == 0
    layer.append(rows(spark, (1, "", None), (2, None, None), (3, "a/b=c", "2024-03-01")), "first")
    layer.append(rows(spark, (9, "a", None)), "first")  # same label: already done
    layer = open_layer()  # another process
    layer.replace(rows(spark, (4, "", "2024-03-02")), [("", None), ("never there", None)], "second")
    layer.append(rows(spark, (5, "", "2024-03-02")), "third")
    for current in (layer, open_layer()):
        assert content(current.read()) == [(2, None, "None"), (3, "a/b=c", "2024-03-01"), (4, "", "2024-03-02"), (5, "", "2024-03-02")]
        assert content(current.read(version=1)) == [(1, "", "None"), (2, None, "None"), (3, "a/b=c", "2024-03-01")]
        assert content(current.read(wanted=lambda v: v[0] is None)) == [(2, None, "None")]
        assert content(current.read_commit("third")) == [(5, "", "2024-03-02")]
        assert {v[0] for v in current.changed_since(1)} == {""}
    layer.overwrite(layer.read().limit(0), "emptied")
    assert open_layer().read().count() == 0 and open_layer().read(version=3).count() == 4


def test_a_stopped_write_leaves_the_old_version(spark, open_layer, monkeypatch):
    layer = open_layer()
    layer.append(rows(spark, (1, "a", None), (2, "b", None)), "first")

    def stop(*_):
        raise KeyboardInterrupt

    for change in (lambda l: l.append(rows(spark, (3, "a", None)), "more"), lambda l: l.overwrite(rows(spark, (3, "a", None)), "all")):
        stopped = open_layer()
        monkeypatch.setattr(stopped, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            change(stopped)
        again = open_layer()
        assert content(again.read()) == [(1, "a", "None"), (2, "b", "None")]
    change(again)
    assert content(open_layer().read()) == [(3, "a", "None")]


def test_compaction_and_history(spark, open_layer):
    layer = open_layer()
    for i in range(4):
        layer.append(rows(spark, *((10 * i + k, kind, None) for k in range(5) for kind in "ab")), f"load {i}")
    layer.append(rows(spark, (99, "c", None)), "one file only")
    before = content(layer.read())
    assert layer.compact("packed") == 2
    assert sorted(s.files for s in layer.stored()) == [1, 1, 1] and content(open_layer().read()) == before
    assert layer.compact("again") == 0 and layer.version == 6
    assert content(layer.read(version=1)) == before[:0] + content(layer.read_commit("load 0"))
    assert layer.give_up_history() == 8
    assert content(open_layer().read()) == before and open_layer().read(version=1).count() == 0


def test_large_parts_get_several_files(spark):
    layer = VersionedLayer(spark, new_workspace(spark, "versions-test"), SCHEMA)
    for i in range(9):
        layer.append(spark.range(i * 1000, i * 1000 + 1000).selectExpr("id", "'x' AS kind", "NULL AS day"), str(i))
    size = sum(s.bytes for s in layer.stored())
    assert layer.compact("packed", file_bytes=size // 3) == 1
    (stored,) = layer.stored()
    assert 1 < stored.files <= 4 and stored.rows == 9000
    assert layer.read().distinct().count() == 9000


def test_delete_where_rewrites_only_folders_with_such_rows(spark, open_layer):
    layer = open_layer()
    layer.append(rows(spark, (1, "a", None), (2, "a", None), (3, "b", None)), "first")
    layer.append(rows(spark, (1, "a", None)), "second")
    layer.append(rows(spark, (4, "a", None), (None, "b", None)), "third")
    kept = {s.folder for s in layer.stored()}
    assert layer.delete_where(F.col("id") == 1, "gone") == 2
    assert content(open_layer().read()) == [(2, "a", "None"), (3, "b", "None"), (4, "a", "None"), (None, "b", "None")]
    assert len(kept & {s.folder for s in layer.stored()}) == 3 and len(layer.stored()) == 4
    assert layer.delete_where(F.col("id") == 1, "again") == 0 and layer.version == 4


@pytest.mark.parametrize("parts", [(), ("day",)])
def test_hashes_take_half_of_their_text_on_disk(spark, parts):
    rows = spark.range(4000).select(F.sha2(F.col("id").cast("string"), 256).alias("pk"), F.lit("d").alias("day")).coalesce(1)
    layer = VersionedLayer(spark, new_workspace(spark, "test-size"), rows.schema, parts)
    layer.append(rows, "a")
    assert sum(s.bytes for s in layer.stored()) < 4000 * 45
    assert layer.read().exceptAll(rows).isEmpty() and layer.read().count() == 4000
    plain = new_workspace(spark, "test-size")
    append_layer(rows, plain)
    (size,) = spark.read.parquet(plain).select("_metadata.file_size").distinct().first()
    assert size < 4000 * 45
