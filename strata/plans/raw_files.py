"""Jobs over raw landed JSON files: parse, quarantine, profile and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.context import RunContext
from strata.operators.ingest import to_bronze
from strata.operators.quality import quality_summary, schema_fits
from strata.plans import jobs as layer_jobs
from strata.plans import layers as jobs
from strata.plans.incremental import GoldFollower
from strata.plans.layers import LayerPaths
from strata.sources import json_files, layers, tables
from strata.sources.versions import VersionedLayer
from strata.sources.workspace import new_workspace


def read_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per change record of every valid landed file."""
    return json_files.read_json_events(tables.landing_files(spark, data_dir))


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level field of the raw records with its frequency and JSON types."""
    return json_files.field_profile(tables.landing_files(spark, data_dir))


def quarantine_files(files: DataFrame, paths: LayerPaths) -> DataFrame:
    """Write corrupt files, with reason and full text, to the quarantine folder."""
    target = f"{paths.quarantine}/files"
    json_files.corrupt_files(files).write.mode("append").parquet(target)
    return layers.read_layer(files.sparkSession, target)


def quarantine_corrupt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that cannot be loaded, kept apart from Bronze with their text."""
    paths = LayerPaths(new_workspace(spark, "quarantine_corrupt_files"))
    return quarantine_files(tables.landing_files(spark, data_dir), paths)


def ingest_json_files(
    spark: SparkSession,
    files: DataFrame,
    paths: LayerPaths,
    run: RunContext,
    mark_on: str | None = None,
) -> DataFrame:
    """Quarantine corrupt files and append the records of the valid ones to Bronze.

    Each record keeps its file as ``batch_file``; records repeated across files
    stay repeated.  ``mark_on`` makes the run incremental like ``bronze_ingest``
    (e.g. over a folder read with ``json_files.landed_files``).  Returns the
    rows this run appended.
    """
    # Parse each file once: the classified files (with their parsed records)
    # are staged, and both the quarantine and the records read the staged copy.
    staging = f"{paths.root}/staging/json_files"
    json_files.classify_files(files).write.mode("overwrite").parquet(staging)
    classified = spark.read.parquet(staging)
    json_files.corrupt_of_classified(classified).write.mode("append").parquet(f"{paths.quarantine}/files")
    records = json_files.records_of_classified(classified).withColumnRenamed("file_name", "batch_file")
    return jobs.bronze_ingest(spark, records, paths, run, mark_on=mark_on)


def bronze_ingest_from_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed JSON files into an empty Bronze, quarantining corrupt files."""
    paths = LayerPaths(new_workspace(spark, "bronze_from_json"))
    ingest_json_files(spark, tables.landing_files(spark, data_dir), paths, layer_jobs.JSON_RUN)
    return layers.read_layer(spark, paths.bronze, schemas.BRONZE)



def recover_quarantined(quarantine: VersionedLayer, bronze: VersionedLayer, run: RunContext) -> DataFrame:
    """Append the readable records of quarantined files to Bronze, once; returns these records.

    The quarantine keeps the whole texts, and with them what couldn't be recovered.
    """
    records = json_files.recover_records(quarantine.read())
    bronze.append(to_bronze(records.withColumnRenamed("file_name", "batch_file"), run), run.run_id)
    return records


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that could be read from landed files that can't be loaded as a whole."""
    paths = LayerPaths(new_workspace(spark, "quarantine_recovery"))
    quarantine = VersionedLayer(spark, f"{paths.quarantine}/files", schemas.QUARANTINED_FILE)
    quarantine.append(json_files.corrupt_files(tables.landing_files(spark, data_dir)), "landed")
    return recover_quarantined(quarantine, VersionedLayer(spark, paths.bronze, schemas.BRONZE), layer_jobs.JSON_RUN)


def folder_to_gold(spark: SparkSession, files: DataFrame, expected_schemas: DataFrame, paths: LayerPaths, run: RunContext) -> DataFrame:
    """Take landed JSON files through all layers: quarantine, Bronze, Silver, quality report, Gold, audit.

    Files that Bronze or the quarantine already hold aren't taken up again.  Corrupt files and a failed
    quality report don't stop the run.  Returns the Gold rows of the run's day.
    """
    follower = GoldFollower(spark, paths)
    quarantine = VersionedLayer(spark, f"{paths.quarantine}/files", schemas.QUARANTINED_FILE)
    bronze = follower.target.bronze
    known = bronze.read().select(F.col("batch_file").alias("file_name")).union(quarantine.read().select("file_name"))
    classified = json_files.classify_files(files.join(known.distinct(), "file_name", "left_anti"))
    staged = VersionedLayer(spark, new_workspace(spark, "landed"), classified.schema)
    staged.append(classified, run.run_id)  # so that each file is parsed once
    records = json_files.records_of_classified(staged.read()).withColumnRenamed("file_name", "batch_file")
    quarantine.append(json_files.corrupt_of_classified(staged.read()), run.run_id)
    gold = follower.refresh(records, run)
    fits = schema_fits(spark, "silver", schemas.SILVER, expected_schemas)
    layers.write_quality_report(quality_summary(follower.target.silver(), run.run_ts_text, schema_ok=fits), paths.quality)
    return gold


def json_folder_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold user features from all landed JSON files, in one run through empty layers."""
    paths = LayerPaths(new_workspace(spark, "json_folder_to_gold"))
    files, expected = tables.landing_files(spark, data_dir), tables.layer_schemas(spark, data_dir)
    return folder_to_gold(spark, files, expected, paths, RunContext.started("2024-05-15T06:00:00Z"))
