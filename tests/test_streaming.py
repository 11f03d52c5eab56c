"""Streaming jobs: resume from checkpoints without loss or duplicates, equal to batch results."""

import os

from pyspark.sql import functions as F
from strata.context import RunContext
from strata.operators.ingest import to_bronze
from strata.sources.workspace import new_workspace
from strata.streaming import reports
from tests.helpers import change

RUN = RunContext.at("r", "2024-06-30T00:00:00Z")


def land(raw, landing, files):
    """Write the given landed files, one Parquet file each, into the landing folder."""
    for i, name in enumerate(files):
        raw.where(F.col("batch_file") == name).coalesce(1).write.mode("overwrite").parquet(
            f"{landing}/{os.path.basename(name)}"
        )


def test_repeated_micro_batch_adds_nothing(spark):
    path = new_workspace(spark, "test-stream")
    part = spark.createDataFrame([(None, "click", "u", 2)], reports.HOURLY)
    results = lambda: reports.PartialResults(spark, path, reports.HOURLY, lambda parts: parts)
    results().add(part, 0)
    results().add(part, 0)  # started again
    assert results().read().count() == 1
    results().add(part, 1)
    assert results().read().count() == 2
