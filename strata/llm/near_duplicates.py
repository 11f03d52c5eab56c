"""Group documents whose sets of word shingles nearly agree, by min-max hashing.

Each random permutation of the shingles yields two values, the smallest and the
largest, so a signature takes half the hash evaluations of plain min-hashing.  Bands
of the signature are compared across the corpus; documents that share one are brought
together and confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import free_name, pieces, raw_bytes, store
from strata.llm.graph import components

SHINGLE_WORDS = 5
LEAST_PERCENT = 80

#: 322 values in 46 bands of 7: a pair at a similarity of 0.8 is missed with probability
#: 0.00002, at 0.85 with 0.00000002.
PERMUTATIONS = 161
BAND_VALUES = 7
#: Shingles of the documents that one task compares with each other, about.
BLOCK_SHINGLES = 2_000_000
#: Pairs whose signatures agree in so much less than the similarity asked for aren't
#: looked at: more than five standard deviations of the estimate.
SLACK = 0.11

_random = np.random.default_rng(20240301)
_MULTIPLY = (_random.integers(0, 1 << 32, PERMUTATIONS, np.uint32) | 1)[:, None]
_ADD = _random.integers(0, 1 << 32, PERMUTATIONS, np.uint32)[:, None]
_MIX = _random.integers(0, 1 << 63, 64, np.uint64) | np.uint64(1)
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of runs of ``words`` words; a shorter text is one run."""
    parts = text.translate(LOWER).split()
    if not parts:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(h))
    total = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        total = _mixed(total + h[k : len(h) - size + 1 + k] * _MIX[k])
    return np.unique(total)


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest and the largest item under each permutation."""
    low = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    top = (items >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(top), 2048):
        values = top[None, start : start + 2048] * _MULTIPLY + _ADD
        low = np.minimum(low, values.min(1))
        high = np.maximum(high, values.max(1))
    return np.concatenate([low, high])


def _bands(values: np.ndarray) -> np.ndarray:
    rows = values.astype(np.uint64).reshape(-1, BAND_VALUES)
    return _mixed(_mixed((rows * _MIX[:BAND_VALUES]).sum(1)) + np.arange(len(rows), dtype=np.uint64)).view(np.int64)


def _sign(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sizes, nodes, bands = [], [], []
            for text in raw_bytes(batch.column("text")):
                items = shingles(text, words)
                sizes.append(len(items))
                nodes.append(xxhash.xxh3_64_intdigest(items.tobytes()) - (1 << 63) if len(items) else None)
                bands.append(_bands(signature(items)) if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("row"),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "row", "n_shingles", "node", "bands"],
            )

    return run


def confirmed_links(texts: list[bytes], parts: np.ndarray, words: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected among ``texts``: no more than one less than texts.

    A pair is linked if 100 times the common shingles are ``percent`` times all of theirs at
    least.  If there are two parts, only pairs across them count.
    """
    sets = [shingles(t, words) for t in texts]
    sizes = np.array([len(s) for s in sets])
    signatures = np.array([signature(s) for s in sets]) if len(sets) > 8 else None
    group = np.arange(len(sets))
    across = len(np.unique(parts)) > 1
    links = []
    for i in range(len(sets) - 1):
        fits = 100 * np.minimum(sizes[i + 1 :], sizes[i]) >= percent * np.maximum(sizes[i + 1 :], sizes[i])
        if across:
            fits &= parts[i + 1 :] != parts[i]
        others = np.flatnonzero(fits) + i + 1
        others = others[group[others] != group[i]]
        if signatures is not None and len(others):
            close = (signatures[others] == signatures[i]).mean(1)
            by = np.argsort(-close, kind="stable")
            others = others[by][close[by] >= percent / 100 - SLACK]
        while len(others):
            j, others = others[0], others[1:]
            both = np.concatenate([sets[i], sets[j]])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= percent * (len(both) - common):
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
                others = others[group[others] != group[i]]
    return links


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """A row per document: doc_id, row, n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id that can be reached over linked documents, and
    ``kept`` marks the document that has it.  ``row`` is a hash of key and text, to find the
    row again.  Null, empty and blank texts have no shingles and are linked with nothing;
    so their component_id is their own doc_id, and they are kept.  A null doc_id names a
    component only if it has no others; all its documents then count as kept.  Rows that
    repeat a doc_id are documents of their own.

    Copies with equal sets count as one node from the start.  Documents that share a band,
    directly or over others, form a cluster.  A cluster of more than ``BLOCK_SHINGLES`` is cut
    into blocks that are compared two by two, so a task holds two blocks at most.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    kind = dict(docs.dtypes)["doc_id"]
    signed = store(
        keyed.mapInArrow(_sign(words), f"doc_id {kind}, row bigint, n_shingles bigint, node bigint, bands array<bigint>"),
        "signatures",
    )
    nodes = signed.where("node IS NOT NULL").groupBy("node")
    keys = nodes.agg(F.any_value("bands").alias("bands")).select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    near = keys.join(shared, "band").where("node != first").select("node", "first").distinct()
    clusters = components(near, "clusters")

    # one row of each node, with its cluster and the blocks it is compared in
    chosen = nodes.agg(F.min("row").alias("row"), F.any_value("n_shingles").alias("n")).join(clusters, "node")
    blocks = chosen.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = (
        chosen.join(blocks, "root")
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .select("row", "node", "root", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("row", "node", "root", "part", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        ids = group["node"].to_numpy()
        links = confirmed_links([t.encode() for t in group["text"]], group["part"].to_numpy(), words, percent)
        return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype="int64")

    together = keyed.select("row", "text").join(placed, "row").groupBy("root", "x", "y")
    linked = components(together.applyInPandas(compare, "a bigint, b bigint"), "links")

    ids = nodes.agg(F.min("doc_id").alias("least_id")).join(linked, "node", "left")
    ids = ids.select("node", "least_id", F.coalesce("root", "node").alias("root"))
    named = ids.groupBy("root").agg(F.min("least_id").alias("component_id"))
    names = ids.join(named, "root").select("node", "component_id")
    return signed.join(names, "node", "left").select(
        "doc_id",
        "row",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest doc_id.

    Groups without any doc_id stay whole.  Of rows that repeat doc_id and text, one stays.
    """
    row = free_name(docs, "row_key")
    kept = near_duplicates(docs, words, percent).where("kept").select(F.col("row").alias(row))
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    return keyed.join(kept, row, "left_semi").dropDuplicates([row]).select(*docs.columns)
