"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.workspace import new_workspace

#: ASCII white space between words: space, and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Text is handed to numpy in pieces of about this many bytes, so that a task's
#: memory does not depend on how many rows an Arrow batch holds.
PIECE_BYTES = 8 << 20


def free_name(df: DataFrame | Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in (df.columns if isinstance(df, DataFrame) else df)}
    while name.lower() in taken:
        name += "_"
    return name


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back, which cuts its lineage.

    The files survive the loss of executors, and later readers don't compute ``df`` again.
    """
    spark: SparkSession = df.sparkSession
    path = new_workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def pieces(batches: Iterable[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``most`` bytes in each (one row at least)."""
    for batch in batches:
        start = size = 0
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for row, length in enumerate(lengths):
            if row > start and size + length > most:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)


def raw_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null is empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def in_fold(column: str, folds: int, fold: int) -> F.Column:
    """Whether CRC-32 of the key as text leaves ``fold`` when divided by ``folds``; false for null."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == fold, F.lit(False))
