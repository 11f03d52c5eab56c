"""Nearest neighbours by cosine, over several shifted space-filling curves.

Vectors are projected to a few random directions, shifted, and put in the order of a
Hilbert curve through that space, so near vectors tend to get near places.  One order
misses neighbours that the curve separates; several with other directions and shifts
rarely all do.  Each order is range-partitioned and cut into blocks of its own, a query is
compared with the blocks around its place, and what the orders find is merged and ranked.

How far to look around a place is measured, not guessed: for a sample of queries the
true neighbours are found by comparison with every vector, and the window is made wide
enough for ``RECALL`` of them.  Vectors with structure need narrow windows; in data
without any, no index can do much better than looking at a good part of all vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from strata.llm.common import store

CURVES = 16
DIRECTIONS = 8
BITS = 7
BLOCK = 2048
RECALL = 0.96
#: Cosines that agree in so many digits are ties.
TIE_DIGITS = 12
#: The directions' centre and spread are taken from so many vectors, the window from so many queries.
FIT_VECTORS = 5_000
FIT_QUERIES = 200


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells (rows of unsigned coordinates below 2**bits) along a Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    # undo the turns and reflections that each level of the curve adds, highest bit first
    for level in range(bits - 1, 0, -1):
        high, below = 1 << level, (1 << level) - 1
        for axis in x:
            turned = (axis & high) > 0
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            if axis is not x[0]:
                axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level) & 1
    return key


def _unit(column: pa.Array | pd.Series) -> np.ndarray:
    rows = column.to_pylist() if isinstance(column, pa.Array) else list(column)
    x = np.array([np.asarray(r, np.float64) for r in rows])
    x /= np.abs(x).max(1, keepdims=True)  # so that no square is too large or small
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _with_direction(vectors: DataFrame) -> DataFrame:
    """Adds ``vector``, a hash that vectors of one direction share, whatever their length."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = np.round(_unit(batch.column("embedding")), TIE_DIGITS) + 0.0  # no negative zeros
                hashes = [xxhash.xxh3_64_intdigest(row.tobytes()) for row in unit]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.array(hashes, np.uint64).view(np.int64))], [*batch.schema.names, "vector"])

    return vectors.mapInArrow(add, StructType([*vectors.schema.fields]).add("vector", LongType()))


class Curves:
    """Random directions and shifts of all curves, scaled to the spread of a sample."""

    def __init__(self, sample: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        size = sample.shape[1]
        self.centre = sample.mean(0)
        self.directions = [
            np.linalg.qr(random.standard_normal((size, min(size, DIRECTIONS))))[0] for _ in range(CURVES)
        ]
        spread = 4 * max(float((sample - self.centre).std()), 1e-9)
        self.scale = (1 << BITS - 1) / (2 * spread)
        self.shifts = random.uniform(0, 1 << BITS - 1, (CURVES, self.directions[0].shape[1])) + spread * self.scale

    def keys(self, x: np.ndarray) -> np.ndarray:
        """A column of keys per curve."""
        at = [(x - self.centre) @ d * self.scale + s for d, s in zip(self.directions, self.shifts)]
        return np.stack([hilbert_keys(np.clip(a, 0, (1 << BITS) - 1).astype(np.int64), BITS) for a in at], 1)


def _usable(vectors: DataFrame) -> DataFrame:
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(
        ~odd & F.exists("embedding", lambda x: x != 0)
    )


def _best(x: np.ndarray, y: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of x, row of y, cosine) of the ``most`` nearest rows of y to each of x, both of unit length.

    Of equally near rows, the first ones are taken.
    """
    near = np.round(x @ y.T, TIE_DIGITS) - np.arange(len(y)) * (0.4 * 10.0**-TIE_DIGITS / max(1, len(y)))
    most = min(most, len(y))
    at = np.argpartition(-near, most - 1, axis=1)[:, :most].ravel()
    of = np.repeat(np.arange(len(x)), most)
    return of, at, (x[of] * y[at]).sum(1)


def _places(distinct: DataFrame, count: int, curves: Curves, name: str) -> DataFrame:
    """(curve, vector, at): the place of each of ``count`` distinct vectors in each order, from 0."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = curves.keys(_unit(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vector"), pa.array(list(found), pa.list_(pa.int64()))], ["vector", "keys"]
                )

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            rows = pa.array(np.arange(done, done + batch.num_rows))
            done += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, rows], [*batch.schema.names, "row"])

    keyed = distinct.mapInArrow(keys, "vector bigint, keys array<bigint>").select(
        "vector", F.posexplode("keys").alias("curve", "key")
    )
    ordered = keyed.repartitionByRange("curve", "key", "vector").sortWithinPartitions("curve", "key", "vector")
    ordered = ordered.withColumn("slice", F.spark_partition_id())
    rows = store(ordered.mapInArrow(number, "vector bigint, curve int, key bigint, slice int, row bigint"), name)
    # slices follow each other in the order of all curves, so each curve is a range of rows of its own
    sizes = rows.groupBy("slice").count()
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    at = F.col("offset") + F.col("row") - F.col("curve") * F.lit(count).cast("long")
    return rows.join(offsets, "slice").select("curve", "vector", at.alias("at"))


def _needed_window(distinct: DataFrame, queries: DataFrame, places: DataFrame, most: int, recall: float) -> int:
    """Half the window at which ``recall`` of the sampled queries' true neighbours are found."""
    sample = queries.orderBy(F.xxhash64("vector")).limit(FIT_QUERIES).select("vector", "embedding").collect()
    ids = np.array([r.vector for r in sample])
    x = _unit(pd.Series([r.embedding for r in sample]))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                of, at, near = _best(x, _unit(batch.column("embedding")), most + 1)
                vectors = batch.column("vector").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array(ids[of]), pa.array(vectors[at]), pa.array(near)], ["q", "v", "near"])

    found = distinct.select("vector", "embedding").mapInArrow(compare, "q bigint, v bigint, near double").where("q != v")
    by = Window.partitionBy("q").orderBy(F.desc("near"))
    true = found.withColumn("rank", F.row_number().over(by)).where(F.col("rank") <= most)
    a, b = places.alias("a"), places.alias("b")
    apart = (
        true.join(a, F.expr("q = a.vector"))
        .join(b, F.expr("v = b.vector AND a.curve = b.curve"))
        .groupBy("q", "v")
        .agg(F.min(F.abs(F.col("a.at") - F.col("b.at"))).alias("apart"))
    )
    return int(apart.agg(F.percentile("apart", F.lit(recall))).first()[0] or 0) + 1


def nearest(vectors: DataFrame, is_query, most: int = 5, recall: float = RECALL, seed: int = 0) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``most`` nearest other vectors of each query.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id.  The score is the
    cosine in double precision; ties go to the smaller vec_id.  Every usable vector is a candidate.
    Those null, zero or with null or non-finite components, and those without vec_id, take no part.
    Vectors must have equal lengths.  Rows that repeat a vec_id are listed once, with the nearest.

    Vectors of one direction are indexed once, with their ``most`` + 1 smallest ids, so many copies of one
    vector make no large group.
    """
    spark = vectors.sparkSession
    kind = dict(vectors.dtypes)["vec_id"]
    rows = _with_direction(_usable(vectors.select("vec_id", "embedding")))
    by = Window.partitionBy("vector").orderBy("vec_id")
    few = rows.withColumn("n", F.row_number().over(by)).where(F.col("n") <= most + 1)
    distinct = store(
        few.groupBy("vector").agg(F.any_value("embedding").alias("embedding"), F.sort_array(F.collect_set("vec_id")).alias("ids")),
        "vectors",
    )
    query_rows = rows.where(is_query).select("vec_id", "vector").distinct()
    queries = distinct.join(query_rows.select("vector").distinct(), "vector", "left_semi")
    sample = [r.embedding for r in distinct.orderBy(F.xxhash64("vector")).limit(FIT_VECTORS).select("embedding").collect()]
    if not sample:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    count = distinct.count()
    places = _places(distinct, count, Curves(_unit(pd.Series(sample)), seed), "curves")
    half = _needed_window(distinct, queries, places, most, recall)

    placed = places.join(distinct.select("vector", "embedding", F.get("ids", F.lit(0)).alias("least")), "vector")
    blocks = placed.withColumn("block", F.floor(F.col("at") / BLOCK)).withColumn("asks", F.lit(False))
    first = F.floor(F.greatest(F.col("at") - half, F.lit(0)) / BLOCK)
    last = F.floor(F.least(F.col("at") + half, F.lit(count - 1)) / BLOCK)
    asked = placed.join(queries.select("vector"), "vector", "left_semi")
    asked = asked.withColumn("block", F.explode(F.sequence(first, last))).withColumn("asks", F.lit(True))
    columns = ["curve", "block", "asks", "vector", "least", "embedding"]

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("least")  # ties go to the smaller vec_id
        asks = group["asks"].to_numpy(bool)
        vectors = group["vector"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"q": [], "v": [], "least": [], "score": []})
        of, at, near = _best(_unit(group["embedding"][asks]), _unit(group["embedding"][~asks]), most + 1)
        return pd.DataFrame({"q": vectors[asks][of], "v": vectors[~asks][at], "least": group["least"].to_numpy()[~asks][at], "score": near})

    # a vector has one place on each curve, so it is in a block once
    grouped = blocks.select(columns).union(asked.select(columns)).groupBy("curve", "block")
    found = grouped.applyInPandas(search, f"q bigint, v bigint, least {kind}, score double")
    found = found.groupBy("q", "v", "least").agg(F.max("score").alias("score"))
    nearness = F.round("score", TIE_DIGITS).desc()
    by_query = Window.partitionBy("q").orderBy(nearness, "least")
    found = found.withColumn("n", F.row_number().over(by_query)).where(F.col("n") <= most + 1)
    ids = distinct.select(F.col("vector").alias("v"), F.explode("ids").alias("vec_id"))
    pairs = (
        found.join(ids, "v")
        .join(query_rows.select(F.col("vector").alias("q"), F.col("vec_id").alias("query_id")), "q")
        .where("query_id != vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = Window.partitionBy("query_id").orderBy(nearness, "vec_id")
    return pairs.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
