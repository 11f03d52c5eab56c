"""Align the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes.  Where a token of each ends at the same byte, the text
can be cut; the tokens between two cuts form a group, the smallest unit in which one sequence
translates to the other.

Groups are found by pointer jumping.  Every token points to the token of the other sequence that
overlaps it and reaches farthest right, or to itself if none reaches farther.  Following two
pointers at once, again and again, takes all tokens of a group to its last one, after as many steps
as the logarithm of the longest group.

How often two token ids are linked, that is, share a group, is counted over all documents.  Tasks hold
the counts of the most common pairs; all other pairs are looked up by a join, in which none of them is hot.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.common import free_name, pieces, store

#: Pairs whose counts every task holds, 13 bytes each.
HELD_PAIRS = 1 << 19
#: Groups with more links than this have repeated ids counted before they are paired.
WIDE_LINKS = 64
#: Text is aligned in pieces of about this many bytes.
ALIGNED_BYTES = 2 << 20

#: How byte-level BPE splits text into words before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RESULT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, copies array<bigint>"


class Tokenizers:
    """A byte-level BPE (a rank file) and a sentence-piece model, with the bytes of their tokens."""

    def __init__(self, ranks: str, model: str):
        import sentencepiece
        import tiktoken

        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.a_bytes = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.a_bytes[rank] = token
        self.b = sentencepiece.SentencePieceProcessor(model_file=model)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.a_size, self.b_size = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both for the text behind a space; none unless both give back exactly these bytes."""
        if text:
            spaced = " " + text
            a, b = self.a.encode_ordinary(spaced), self.b.encode(text)
            raw = spaced.encode()
            if b"".join([self.a_bytes[i] for i in a]) == raw == b"".join([self.b_bytes[i] for i in b]):
                return a, b
        return [], []


@cache
def _load(ranks: str, model: str) -> Tokenizers:
    return Tokenizers(ranks, model)


def piece_count(model: str) -> int:
    """How many ids a sentence-piece model has."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model).get_piece_size()


def groups_of(a_size: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from the sizes of the tokens of two sequences over the same bytes."""
    a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
    n = len(a_end)
    over_a = np.searchsorted(b_end - b_size, a_end) - 1  # reaches as far as the token at least
    over_b = np.searchsorted(a_end - a_size, b_end) - 1
    ends = a_end[over_b] == b_end
    points = np.concatenate([n + over_a, np.where(ends, n + np.arange(len(b_end)), over_b)])
    while not np.array_equal(farther := points[points], points):
        points = farther
    group = np.cumsum(ends) - 1  # only tokens of the second sequence are last ones
    return group[points[:n] - n], group[points[n:] - n]


def _pair(a: np.ndarray, a_group: np.ndarray, a_copies: np.ndarray, b: np.ndarray, b_group: np.ndarray, b_copies: np.ndarray):
    """(position in a, position in b, copies) of all links; both sides are in order of their groups."""
    first, after = np.searchsorted(b_group, a_group), np.searchsorted(b_group, a_group, "right")
    count = after - first
    left = np.repeat(np.arange(len(a)), count)
    right = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[left]
    return left, right, a_copies[left] * b_copies[right]


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group, the group and how often each stands there."""
    key, copies = np.unique(group * (1 << 32) + ids, return_counts=True)
    return key & 0xFFFFFFFF, key >> 32, copies


def _links(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, row: np.ndarray, ids: int):
    """(row, pair, copies) of the distinct linked pairs of every row; ``row`` is that of each group."""
    wide = np.bincount(a_group, minlength=len(row)) * np.bincount(b_group, minlength=len(row)) > WIDE_LINKS
    parts = []
    for chosen in (False, True):
        x, y = wide[a_group] == chosen, wide[b_group] == chosen
        left, right = (a[x], a_group[x], np.ones(x.sum(), np.int64)), (b[y], b_group[y], np.ones(y.sum(), np.int64))
        if chosen:
            left, right = _distinct(left[1], left[0]), _distinct(right[1], right[0])
        i, j, copies = _pair(*left, *right)
        parts.append((row[left[1][i]], left[0][i] * ids + right[0][j], copies))
    of, pair, copies = (np.concatenate(p) for p in zip(*parts))
    by = np.argsort((of << 40) + pair, kind="stable")
    of, pair, copies = of[by], pair[by], copies[by]
    first = np.flatnonzero(np.r_[True, (np.diff(of) != 0) | (np.diff(pair) != 0)][: len(of)])
    return of[first], pair[first], np.add.reduceat(copies, first) if len(first) else copies


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(values))


@dataclass
class _Writer:
    """Groups as text: ids of one tokenizer joined by commas, a bar between both, semicolons between groups."""

    a: np.ndarray
    b: np.ndarray

    @classmethod
    def over(cls, tokenizers: Tokenizers) -> "_Writer":
        def endings(n: int, last: str) -> np.ndarray:
            return np.array([[f"{i}{end}" for i in range(n)] for end in (",", last)], object)

        return cls(endings(len(tokenizers.a_bytes), "|"), endings(len(tokenizers.b_bytes), ";"))

    def write(self, a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray) -> np.ndarray:
        """The parts of the text in order, one a token."""
        parts = np.empty(len(a) + len(b), object)
        a_last, b_last = (np.r_[np.diff(g) != 0, True][: len(g)].astype(int) for g in (a_group, b_group))
        parts[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = self.a[a_last, a]
        parts[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = self.b[b_last, b]
        return parts


def align(docs: DataFrame, ranks: str, model: str, result: str = "alignment") -> DataFrame:
    """``docs`` with the aligned tokens of each text, as one struct called ``result``.

    ``ranks`` and ``model`` are the files of a byte-level BPE (A) and a sentence-piece model (B), under
    the same path on all executors.  The struct has the number of tokens of each (``n_a``, ``n_b``), of
    groups and of links (pairs of an A and a B token in one group); ``groups`` as text, such as
    ``5,9|7;3|1,4`` for two groups; the distinct id pairs linked (``pairs``: A's id times B's number of
    ids, plus B's id) and how many links each has (``copies``).  Texts are read behind a space.  Null and
    empty texts, and those that a tokenizer doesn't give back byte by byte, have no tokens.  Rows are
    handled one by one.  ``docs`` may not have a column called ``result`` yet; this raises ValueError.
    """
    if result.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"docs already have a column {result}; name another for the result")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _load(ranks, model)
        writer = _Writer.over(tokenizers)
        for batch in pieces(batches, "text", ALIGNED_BYTES):
            encoded = [tokenizers.encode(text or "") for text in batch.column("text").to_pylist()]
            n_a, n_b = (np.array([len(e[k]) for e in encoded]) for k in (0, 1))
            a, b = (np.concatenate([np.array(e[k], np.int64) for e in encoded]) for k in (0, 1))
            # Texts end where a token of each ends, so all rows are aligned as one text.
            a_group, b_group = groups_of(tokenizers.a_size[a], tokenizers.b_size[b])
            parts = writer.write(a, a_group, b, b_group).tolist()
            ends = np.r_[0, np.cumsum(n_a + n_b)].tolist()
            groups = ["".join(parts[i:j])[:-1] for i, j in zip(ends, ends[1:])]
            last = np.flatnonzero(np.r_[np.diff(a_group) != 0, True][: len(a)])
            row = np.repeat(np.arange(len(encoded)), n_a)[last]
            of, pair, copies = _links(a, a_group, b, b_group, row, len(tokenizers.b_bytes))
            distinct = np.bincount(of, minlength=len(encoded))
            links = np.bincount(of, copies, len(encoded)).astype(np.int64)
            columns = [pa.array(x.astype(np.int64)) for x in (n_a, n_b, np.bincount(row, minlength=len(encoded)), links)]
            columns += [pa.array(groups, pa.string()), _lists(pair, distinct), _lists(copies, distinct)]
            value = pa.StructArray.from_arrays(columns, [f.name for f in kind.fields])
            yield pa.RecordBatch.from_arrays([*batch.columns, value], [*batch.schema.names, result])

    kind = StructType.fromDDL(RESULT)
    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add(result, kind))


def count_links(aligned: DataFrame, ids: int, held: int = HELD_PAIRS) -> DataFrame:
    """Replace ``pairs`` and ``copies`` by how common the links of each row are in all of ``aligned``.

    A pair's count is the number of rows that hold it.  ``n_best`` counts the links whose pair is the
    most common one of its A id, ties included; ``count_sum`` adds up the counts of all links.  ``ids``
    is B's number of ids.  Rows without links get zeros; an empty table stays empty.  Earlier columns
    called ``n_best`` or ``count_sum`` are replaced.
    """
    key = free_name(aligned, "row_number")
    rows = store(aligned.withColumn(key, F.monotonically_increasing_id()), "aligned")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, n = np.unique(batch.column("pairs").flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    counts = rows.select("pairs").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    of_a = Window.partitionBy(F.expr(f"pair div {ids}"))  # at most as many rows as B has ids
    counts = store(counts.withColumn("best", F.col("n") == F.max("n").over(of_a)), "pair-counts")
    common = counts.orderBy(F.desc("n"), "pair").limit(held).toArrow()
    by = np.argsort(common["pair"].to_numpy())
    lookup = [common[c].to_numpy()[by] for c in ("pair", "n", "best")]
    shared = aligned.sparkSession.sparkContext.broadcast(lookup)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            pair, copies = (batch.column(c).flatten().to_numpy() for c in ("pairs", "copies"))
            of = np.repeat(np.arange(batch.num_rows), batch.column("pairs").value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            here = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            total, top = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            np.add.at(total, of[here], (copies * n[at])[here] if len(known) else 0)
            np.add.at(top, of[here], (copies * best[at])[here] if len(known) else 0)
            rest = np.bincount(of[~here], minlength=batch.num_rows)
            columns = [batch.column(key), pa.array(top), pa.array(total), _lists(pair[~here], rest), _lists(copies[~here], rest)]
            yield pa.RecordBatch.from_arrays(columns, [key, "n_best", "count_sum", "pairs", "copies"])

    schema = f"{key} bigint, n_best bigint, count_sum bigint, pairs array<bigint>, copies array<bigint>"
    judged = store(rows.select(key, "pairs", "copies").mapInArrow(judge, schema), "judged-links")
    rare = judged.select(key, F.explode(F.arrays_zip("pairs", "copies")).alias("link")).select(key, "link.pairs", "link.copies")
    rare = rare.join(counts, F.col("pairs") == F.col("pair")).select(
        key, (F.col("copies") * F.col("best").cast("int")).alias("n_best"), (F.col("copies") * F.col("n")).alias("count_sum")
    )
    sums = judged.select(key, "n_best", "count_sum").union(rare).groupBy(key).agg(*(F.sum(c).alias(c) for c in ("n_best", "count_sum")))
    return rows.drop("pairs", "copies", "n_best", "count_sum").join(sums, key).drop(key)
