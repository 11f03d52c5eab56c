"""Find and remove documents that quote benchmark items.

Documents are cut into shards.  For each shard a suffix array over its words is built,
and every suffix of the benchmark items is looked up in it by binary search.  All
places that share at least a window of words are found; neighbouring ones merge into
the longest verbatim matches, with their location in item and document.

Only words that can be part of a match enter a suffix array: a match lies in a run of
words that all occur in the benchmark, at least as long as the window.  That loses
nothing and leaves out most of an ordinary corpus.  No data are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.common import free_name, pieces, raw_bytes, store

WINDOW_WORDS = 10
#: Benchmark items are looked up in blocks of about this many words, each in a pass over
#: the documents, so what a task holds of the benchmark is bounded.
BLOCK_WORDS = 500_000
#: Words in a shard's suffix array, about.
SHARD_WORDS = 1 << 20

#: Lower-cases A-Z and blanks ASCII other than letters and digits; bytes of other characters stay.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)

#: The same words, as a pattern.
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

RESULT = "struct<n_words:bigint,n_hit:bigint,matches:array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>>"


def words_of(text: bytes) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters, lower-cased in A-Z."""
    return text.translate(FOLD).split()


@dataclass
class Block:
    """Benchmark items as word numbers, one after the other."""

    words: dict[bytes, int]
    item_ids: list[str | None]
    tokens: np.ndarray
    item_of: np.ndarray  # by token
    start_of: np.ndarray  # of items in tokens
    suffixes: np.ndarray  # tokens at which a window begins
    need: np.ndarray  # words that a suffix has to share: the window, or all of a shorter item
    runs: list[tuple[int, np.ndarray]]  # (length of a window, which words occur in items with such)


def _block(items: list[tuple[str | None, list[bytes]]], window: int) -> Block:
    words: dict[bytes, int] = {}
    ids = [np.fromiter((words.setdefault(w, len(words)) for w in item), np.int32, len(item)) for _, item in items]
    lengths = np.array([len(x) for x in ids])
    need = np.minimum(lengths, window)
    start_of = np.cumsum(lengths) - lengths
    suffixes = np.concatenate([np.arange(s, s + n - k + 1) for s, n, k in zip(start_of, lengths, need)])
    runs = []
    for k in np.unique(need):
        member = np.zeros(len(words) + 1, bool)  # the last is for words that aren't in the benchmark
        member[np.concatenate([x for x, n in zip(ids, need) if n == k])] = True
        runs.append((int(k), member))
    item_of = np.repeat(np.arange(len(items)), lengths)
    return Block(words, [i for i, _ in items], np.concatenate(ids), item_of, start_of, suffixes, need[item_of[suffixes]], runs)


def blocks(benchmark: DataFrame, window: int = WINDOW_WORDS, most: int = BLOCK_WORDS) -> Iterator[Block]:
    """The benchmark's items that have words, in blocks of bounded size."""
    items: list[tuple[str | None, list[bytes]]] = []
    size = 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if words := words_of((text or "").encode()):
            items.append((item_id, words))
            size += len(words)
        if size >= most:
            yield _block(items, window)
            items, size = [], 0
    if items:
        yield _block(items, window)


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` words, by prefix doubling."""
    rank = np.unique(tokens, return_inverse=True)[1].astype(np.int64) + 1
    order = np.argsort(rank, kind="stable")
    done = 1
    while done < depth and rank[order[-1]] < len(tokens):
        after = np.zeros_like(rank)
        after[:-done] = rank[done:]
        key = rank * (len(tokens) + 2) + after
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.r_[True, np.diff(key[order]) != 0])
        done *= 2
    return order


def _bounds(text: np.ndarray, order: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``order`` the suffixes lie that begin with the window of each benchmark suffix."""
    width = int(block.need.max())
    padded = np.r_[text, np.full(width, -1, text.dtype)]
    pattern = np.r_[block.tokens, np.full(width, -1, block.tokens.dtype)]
    found = []
    for upper in (False, True):
        low, high = np.zeros(len(block.suffixes), np.int64), np.full(len(block.suffixes), len(order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = order[np.minimum(middle, len(order) - 1)]
            less = np.zeros(len(at), bool)  # whether the suffix in the middle lies before the bound
            same = np.ones(len(at), bool)
            for k in range(width):
                same &= k < block.need
                a, b = padded[at + k], pattern[block.suffixes + k]
                less |= same & (a < b)
                same &= a == b
                if not same.any():
                    break
                if upper:
                    less |= same & (k + 1 == block.need)
            low = np.where(open_ & less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        found.append(low)
    return found[0], found[1]


class Shard:
    """Runs of benchmark words of some documents, and the search in them."""

    def __init__(self, block: Block):
        self.block, self.texts, self.places, self.size = block, [], [], 0

    def add(self, row: int, ids: np.ndarray) -> None:
        wanted = np.zeros(len(ids), bool)
        for length, member in self.block.runs:
            edges = np.flatnonzero(np.diff(np.r_[False, member[ids], False]))
            for start, end in zip(edges[::2], edges[1::2]):
                if end - start >= length:
                    wanted[start:end] = True
        edges = np.flatnonzero(np.diff(np.r_[False, wanted, False]))
        for start, end in zip(edges[::2], edges[1::2]):
            self.texts += [ids[start:end], [-1]]
            self.places.append((self.size, row, start))
            self.size += end - start + 1

    def matches(self) -> dict[int, list[tuple[int, int, int, int]]]:
        """By row: (item, first word in the item, first word in the document, words) of each longest match."""
        if not self.places:
            return {}
        block, text = self.block, np.concatenate(self.texts).astype(np.int32)
        order = suffix_array(text, int(np.diff(np.r_[block.start_of, len(block.tokens)]).max()))
        low, high = _bounds(text, order, block)
        counts = high - low
        which = np.repeat(np.arange(len(counts)), counts)
        at = order[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]]
        suffix, need = block.suffixes[which], block.need[which]
        # windows that follow each other on one diagonal of the same item and run make one match
        item, diagonal = block.item_of[suffix], at - suffix
        by = np.lexsort((at, diagonal, item))
        at, suffix, need, item, diagonal = (x[by] for x in (at, suffix, need, item, diagonal))
        new = np.r_[True, (np.diff(item) != 0) | (np.diff(diagonal) != 0) | (np.diff(at) != 1)][: len(at)]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(at)][: len(first)] - 1
        starts, rows, words = (np.array(x) for x in zip(*self.places))
        run = np.searchsorted(starts, at[first], "right") - 1
        found: dict[int, list[tuple[int, int, int, int]]] = {}
        for r, i, s, d, n in zip(
            rows[run].tolist(),
            item[first].tolist(),
            (suffix[first] - block.start_of[item[first]]).tolist(),
            (at[first] - starts[run] + words[run]).tolist(),
            (at[last] + need[last] - at[first]).tolist(),
        ):
            found.setdefault(r, []).append((i, s, d, n))
        return found


def _covered(matches: list[dict]) -> int:
    """Words that lie in any of the matches."""
    total = end = 0
    for start, n in sorted((m["doc_word"], m["n_words"]) for m in matches):
        total += max(0, start + n - max(start, end))
        end = max(end, start + n)
    return total


def _search(block: Block | None, text: str, result: str, kind: pa.DataType):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            earlier = batch.column(result).to_pylist() if result in batch.schema.names else [None] * batch.num_rows
            found = [list(x["matches"]) if x else [] for x in earlier]
            counts = []
            shard = Shard(block) if block else None

            def close():
                for row, matches in shard.matches().items():
                    found[row] += [
                        {"item_id": block.item_ids[i], "item_word": s, "doc_word": d, "n_words": n} for i, s, d, n in matches
                    ]

            for row, raw in enumerate(raw_bytes(batch.column(text))):
                words = words_of(raw)
                counts.append(len(words))
                if block:
                    unknown = len(block.words)
                    shard.add(row, np.fromiter(map(block.words.get, words, repeat(unknown)), np.int32, len(words)))
                    if shard.size > SHARD_WORDS:
                        close()
                        shard = Shard(block)
            if block:
                close()
            values = [{"n_words": n, "n_hit": _covered(m), "matches": m} for n, m in zip(counts, found)]
            names = [n for n in batch.schema.names if n != result]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(values, kind)], [*names, result]
            )

    return run


def find_matches(
    docs: DataFrame, benchmark: DataFrame, result: str = "contamination", window: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` with the verbatim matches of benchmark items in each text.

    ``result`` is a struct: ``n_words`` of the text, ``n_hit`` of them inside a match, and
    ``matches`` with item_id, first word in item and document (from 0) and length.  A match
    has ``window`` words at least, or is the whole of a shorter item.  Null and empty texts
    have no words, items without words match nothing, and without a benchmark nothing is hit.
    Rows are handled one by one: repeated rows and null keys are fine.  Matches with an item
    whose item_id is null are listed with null.
    """
    schema = StructType.fromDDL(f"r {RESULT}")
    if result in docs.columns:
        raise ValueError(f"docs already have a column {result}; name another for the result")
    kind = pa.struct(
        [
            ("n_words", pa.int64()),
            ("n_hit", pa.int64()),
            ("matches", pa.list_(pa.struct([("item_id", pa.string()), *((n, pa.int32()) for n in ("item_word", "doc_word", "n_words"))]))),
        ]
    )
    out = StructType([*docs.schema.fields]).add(result, schema["r"].dataType)
    found = docs
    for block in blocks(benchmark, window):
        if found is not docs:
            found = store(found, "matches")  # so that no task holds the block before as well
        found = found.mapInArrow(_search(block, "text", result, kind), out)
    return found if found is not docs else docs.mapInArrow(_search(None, "text", result, kind), out)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, least: float = 0.0) -> DataFrame:
    """``docs`` without those of whose words more than the share ``least`` lies in benchmark matches.

    Only matches of ``window`` words or more count: an item of a word or two stands in many texts by chance.
    A text that has the words of such a short item and no others goes as well.
    """
    result = free_name(docs, "contamination")
    long = F.regexp_count("text", F.lit(WORDS)) >= window
    words = F.array_join(F.regexp_extract_all(F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(WORDS), F.lit(0)), " ")
    item = free_name([*docs.columns, result], "item")
    short = benchmark.where(~long).select(words.alias(item)).where(F.col(item) != "").distinct()
    found = find_matches(docs, benchmark.where(long), result, window)
    kept = found.where(F.col(result).n_hit <= least * F.col(result).n_words)
    return kept.withColumn(item, F.when(F.col(result).n_words < window, words)).join(F.broadcast(short), item, "left_anti").select(*docs.columns)
