"""Score texts by a small causal self-attention model over subword ids.

The model predicts each subword from those before it.  Every id seen more than once has an
embedding and an output of its own; the others share one and are told apart by their corpus
counts, so probabilities cover every text.  The most frequent ids are predicted at once, the
rest in two steps: first their group, then the id within it.

Training is spread over the corpus, each text being learned from once.  Texts are dealt by
their hash into slices of about the same size, so the result doesn't depend on how the table
is laid out.  A task improves the shared weights on one slice; what the slices of a round
learned is averaged, and the next round starts from there.  Long texts are scored in
overlapping windows, where each token counts once.

A unigram model over whole words serves as a base line.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from strata.llm.common import pieces, raw_bytes, store
from strata.llm.near_duplicates import LOWER

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 31  # stands for the end of a text, and comes before the first token; more frequent ids have smaller symbols
HEAD = END + 1  # symbols that are predicted at once
WIDTH = 32
AHEAD, SCORED = 8, 16  # tokens of a window that only give context, and those that it scores
ROUNDS = 3
BATCH = 256  # windows a step; fewer where a slice would have less than LEAST_STEPS
LEAST_STEPS = 200
RATE = 0.1
SLICE_TOKENS = 2_000_000
#: Rows of the weights that are averaged together.
BLOCK = 1024
#: Words whose counts every task holds; others are looked up by a join.
COMMON_WORDS = 100_000


def load_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The public subword vocabulary; ``folder`` defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


class Tokenizer:
    """Splits texts into ids; built once per Python process."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __reduce__(self):
        return Tokenizer, (self.ranks,)

    @cached_property  # comparing vocabularies for every text would take longer than splitting it
    def _split(self) -> Callable[[str], list[int]]:
        return _encoding(_Ranks(self.ranks)).encode_ordinary

    def ids(self, text: bytes) -> np.ndarray:
        return np.array(self._split(text.decode()), np.int32)


class _Ranks:
    """A vocabulary as a cache key."""

    def __init__(self, ranks):
        self.ranks = ranks

    def __hash__(self):
        return len(self.ranks)

    def __eq__(self, other):
        return self.ranks is other.ranks or self.ranks == other.ranks


@lru_cache(1)
def _encoding(ranks: _Ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=ranks.ranks, special_tokens={})


def windows(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (AHEAD + SCORED) and targets (SCORED) of each window; -1 where there is none.

    ``symbols`` are those of a text's tokens, ending with END, which also comes before the first.
    """
    count = -(-len(symbols) // SCORED)
    inputs = np.full(AHEAD + count * SCORED, -1, np.int32)
    inputs[AHEAD] = END
    inputs[AHEAD + 1 : AHEAD + len(symbols)] = symbols[:-1]
    targets = np.full(count * SCORED, -1, np.int32)
    targets[: len(symbols)] = symbols
    at = np.arange(count)[:, None] * SCORED + np.arange(AHEAD + SCORED)
    return inputs[at], targets.reshape(count, SCORED)


def text_windows(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of several texts, each of which ends with END."""
    found = [windows(text) for text in np.split(symbols, np.flatnonzero(symbols == END) + 1)[:-1]]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


_distance = np.arange(AHEAD, AHEAD + SCORED)[:, None] - np.arange(AHEAD + SCORED)
_BACK = np.maximum(_distance, 0)
_MASK = np.where(_distance >= 0, 0, -1e9).astype(np.float32)


class Weights:
    """All weights as rows of one matrix, with views of its parts.

    ``embed`` has a row for each symbol; ``out`` one for each symbol of the head, each group and
    each symbol in a group.  Group k has the symbols from ``ends[k]`` to ``ends[k + 1]``.  The last
    input of ``out`` is always 1.  ``steps`` sums the squared gradients of each row.
    """

    def __init__(self, symbols: int, rows: np.ndarray | None = None, steps: np.ndarray | None = None):
        ends = [min(HEAD, symbols)]
        while ends[-1] < symbols:
            ends.append(min(symbols, ends[-1] + min(1024, max(32, ends[-1] // 3))))
        self.symbols, self.ends = symbols, np.array(ends)
        self.top = HEAD + len(ends) - 1
        sizes = {"near": 1, "match": WIDTH, "join": WIDTH, "mix": WIDTH, "embed": symbols, "out": self.top + symbols - HEAD}
        self.start = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist()))
        count = sum(sizes.values())
        self.rows = np.zeros((count, WIDTH), np.float32) if rows is None else rows
        self.steps = np.full(count, 1e-8, np.float32) if steps is None else steps
        self.parts = {n: self.rows[at : at + sizes[n]] for n, at in self.start.items()}

    def __getitem__(self, name: str) -> np.ndarray:
        return self.parts[name]

    def __reduce__(self):
        return Weights, (self.symbols, self.rows, self.steps)

    def copy(self) -> Weights:
        return Weights(self.symbols, self.rows.copy(), self.steps.copy())


def start(frequencies: np.ndarray, seed: int = 0) -> Weights:
    """Untrained weights that predict each symbol by its frequency, whatever comes before."""
    random = np.random.default_rng(seed)
    w = Weights(len(frequencies))
    for name, spread in (("match", 0.02), ("join", WIDTH**-0.5), ("embed", 0.3), ("out", 0.01)):
        w[name][:] = random.normal(0, spread, w[name].shape)
    w["near"][0, : AHEAD + SCORED] = -0.15 * np.arange(AHEAD + SCORED)  # preference for a distance
    w["mix"][:] = np.eye(WIDTH)
    share = frequencies / frequencies.sum()
    groups = np.array([share[a:b].sum() for a, b in zip(w.ends, w.ends[1:])])
    w["out"][:, -1] = np.log2(np.r_[share[:HEAD], groups, share[HEAD:] / np.repeat(groups, np.diff(w.ends))])
    return w


def _powers(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray | float]:
    """Two to the power of each logit, their sum in each row, and what was taken off first so that it is finite."""
    with np.errstate(over="ignore"):
        p = np.exp2(logits)
        total = p @ np.ones(p.shape[1], np.float32)
    if 1e-30 < total.min() and total.max() < 1e30:
        return p, total, 0.0
    high = logits.max(1)
    p = np.exp2(logits - high[:, None])
    return p, p.sum(1), high


def _predict(h: np.ndarray, out: np.ndarray, targets: np.ndarray, share: np.ndarray | None):
    """Binary logarithm of each target's probability; with ``share``, also the gradients of ``h`` and ``out``."""
    logits, at = h @ out.T, np.arange(len(h))
    own = logits[at, targets]
    p, total, high = _powers(logits)
    found = own - high - np.log2(total)
    if share is None:
        return found, None, None
    p *= (share / total)[:, None]
    p[at, targets] -= share
    return found, p @ out, (h.T @ p).T


def _run(w: Weights, inputs: np.ndarray, targets: np.ndarray, learn: bool = False):
    """Binary logarithm of each target's probability, 0 where there is none; the gradients of rows instead, to learn."""
    flat = lambda y: y.reshape(-1, WIDTH)
    x = w["embed"].take(inputs, 0, mode="wrap")
    late = np.ascontiguousarray(x[:, AHEAD:])
    q = late @ w["match"]
    a = q @ x.transpose(0, 2, 1)
    a += w["near"][0][_BACK] + _MASK
    a += np.where(inputs < 0, np.float32(-1e9), np.float32(0))[:, None]
    np.exp2(np.minimum(a, 60, out=a), out=a)
    a /= (a @ np.ones(a.shape[2], np.float32))[:, :, None] + np.float32(1e-30)
    mixed = a @ x
    h = flat(late) @ w["mix"]
    h += flat(mixed) @ w["join"]
    h[:, -1] = 1
    t = targets.ravel()
    there = t >= 0
    share = there * np.float32(1 / max(1, there.sum())) if learn else None
    group = (np.searchsorted(w.ends, t, "right") - 1).astype(np.int16)  # -1 in the head
    found, dh, g = _predict(h, w["out"][: w.top], np.where(group < 0, np.maximum(t, 0), HEAD + group), share)
    out = w.start["out"]
    gradients = [(slice(out, out + w.top), g)]
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(len(w.ends)))
    for k in np.flatnonzero(np.diff(cuts)):
        at = order[cuts[k] : cuts[k + 1]]
        rows = slice(w.top + w.ends[k] - HEAD, w.top + w.ends[k + 1] - HEAD)
        more, d, g = _predict(h[at], w["out"][rows], t[at] - w.ends[k], share[at] if learn else None)
        found[at] += more
        if learn:
            dh[at] += d
            gradients.append((slice(out + rows.start, out + rows.stop), g))
    if not learn:
        return np.where(there, found, 0).reshape(targets.shape)
    dh[:, -1] = 0
    dmixed = (dh @ w["join"].T).reshape(late.shape)
    da = dmixed @ x.transpose(0, 2, 1)
    dx = a.transpose(0, 2, 1) @ dmixed
    da -= (dmixed * mixed).sum(2, keepdims=True)
    da *= a * np.float32(np.log(2))
    du = flat(da @ x)
    near = np.bincount(_BACK.ravel(), da.sum(0).ravel(), WIDTH)[None]
    for name, g in (("near", near), ("match", flat(late).T @ du), ("join", flat(mixed).T @ dh), ("mix", flat(late).T @ dh)):
        gradients.append((slice(w.start[name], w.start[name] + len(g)), g * np.float32(1)))
    dx += da.transpose(0, 2, 1) @ q
    dx[:, AHEAD:] += (dh @ w["mix"].T + du @ w["match"].T).reshape(late.shape)
    key = inputs + 1  # short integers are sorted in linear time
    order = np.argsort(key.astype(np.uint16) if w.symbols < 1 << 16 else key, None, kind="stable")
    ids = inputs.ravel()[order]
    first = np.flatnonzero(np.diff(ids, prepend=-2))
    first = first[ids[first] >= 0]
    begin = first[0]
    gradients.append((w.start["embed"] + ids[first], np.add.reduceat(flat(dx)[order[begin:]], first - begin)))
    return gradients


def log_probability(w: Weights, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural logarithm of each target's probability; 0 where there is none."""
    found = [_run(w, inputs[i : i + BATCH], targets[i : i + BATCH]) for i in range(0, len(inputs), BATCH)]
    return np.concatenate(found) * np.log(2)


def improve(w: Weights, batches: Iterable[tuple[np.ndarray, np.ndarray]], rate: float = RATE) -> tuple[Weights, np.ndarray]:
    """A step for each batch, smaller where a row has moved much; the weights and how often each row moved."""
    w = w.copy()
    moved = np.zeros(len(w.rows), np.float32)
    inner = w.start["embed"]  # the rows before it take part in every prediction
    for inputs, targets in batches:
        for rows, g in _run(w, inputs, targets, learn=True):
            total = w.steps[rows] + np.square(g).mean(1)
            w.steps[rows] = total
            slower = 0.3 if isinstance(rows, slice) and rows.start < inner else 1
            w.rows[rows] -= g * (np.float32(rate * slower) / np.sqrt(total))[:, None]
            moved[rows] += 1
    return w, moved


class Model:
    """Weights, the symbol of each id, and the logarithm of the id's share in that symbol."""

    weights: Weights

    def __init__(self, counts: np.ndarray, texts: int):
        order = np.argsort(-counts, kind="stable")
        own = max(END, int((counts > 1).sum()))  # ids with a symbol of their own; the next is for all others
        self.symbol = np.empty(len(counts), np.int32)
        self.symbol[order] = np.minimum(np.arange(len(counts)), own)
        self.symbol += self.symbol >= END
        rare = np.where(self.symbol == own + 1, counts + 0.5, 0)
        self.share = np.where(rare > 0, np.log(np.maximum(rare, 0.5) / max(rare.sum(), 0.5)), 0.0)
        self.frequencies = np.bincount(self.symbol, counts + 0.5)
        self.frequencies[END] = texts + 0.5

    def symbols(self, ids: np.ndarray) -> np.ndarray:
        return np.r_[self.symbol[ids], np.int32(END)]

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each text, given as ids, and its end."""
        found = [windows(self.symbols(ids)) for ids in texts]
        by_window = log_probability(self.weights, *map(np.concatenate, zip(*found))).sum(1, dtype=float)
        first = np.cumsum([0, *(len(f[0]) for f in found[:-1])])
        return (np.add.reduceat(by_window, first) + [self.share[ids].sum() for ids in texts]) / np.log(10)


def _kind(ranks: dict[bytes, int]) -> type:
    return np.uint16 if len(ranks) < 1 << 16 else np.int32


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with the ids of each text in a column ``token_ids``, stored so that texts are split once."""
    tokenizer, kind = Tokenizer(ranks), _kind(ranks)

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            ids = [tokenizer.ids(text).astype(kind).tobytes() for text in raw_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "token_ids"])

    return store(docs.mapInArrow(split, StructType([*docs.schema, StructField("token_ids", BinaryType())])), "ids")


def train(docs: DataFrame, ranks: dict[bytes, int], rounds: int = ROUNDS) -> Model:
    """Learn from the texts of ``docs``; null and empty ones count as texts that end at once.

    ``docs`` may come from ``encode``.
    """
    kind = _kind(ranks)
    if "token_ids" not in docs.columns:
        docs = encode(docs, ranks)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each id occurs; the number of texts stands under the next one."""
        counts = np.zeros(len(ranks) + 1, np.int64)
        for batch in batches:
            counts[:-1] += np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), minlength=len(ranks))
            counts[-1] += batch.num_rows
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    encoded = docs.select(F.xxhash64(*(c for c in docs.columns if c != "token_ids")).alias("row"), F.col("token_ids").alias("ids"))
    counts = np.zeros(len(ranks) + 1, np.int64)
    for row in encoded.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n  # one row per id of the vocabulary
    model = Model(counts[:-1], int(counts[-1]))
    model.weights = start(model.frequencies)
    slices = max(1, round(int(counts.sum()) / SLICE_TOKENS))
    sliced = encoded.withColumn("slice", F.pmod("row", F.lit(slices)).cast("int"))
    symbol = model.symbol
    for number in range(min(rounds, slices)):
        weights = model.weights

        def learn(table: pa.Table) -> pa.Table:
            """What one slice changes, in blocks of rows: how often each row moved, and times that, by how much."""
            texts = table.sort_by("row").column("ids").to_pylist()
            inputs, targets = text_windows(np.concatenate([np.r_[symbol[np.frombuffer(ids, kind)], np.int32(END)] for ids in texts]))
            order = np.random.default_rng(0).permutation(len(inputs))
            size = max(1, min(BATCH, len(order) // LEAST_STEPS))
            parts = (order[i : i + size] for i in range(0, len(order), size))
            learned, moved = improve(weights, ((inputs[at], targets[at]) for at in parts))
            change = np.c_[learned.rows - weights.rows, learned.steps - weights.steps, np.ones_like(moved)] * moved[:, None]
            blocks = [b for b in range(0, len(moved), BLOCK) if moved[b : b + BLOCK].any()]
            return pa.table({"block": pa.array(blocks, pa.int32()), "change": pa.array([change[b : b + BLOCK].tobytes() for b in blocks], pa.binary())})

        def add(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(c.as_py(), np.float32).astype(float) for c in table.column("change"))
            return pa.table({"block": table.column("block")[:1], "change": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

        own = sliced.where(F.col("slice") % min(rounds, slices) == number)
        own = own.repartitionByRange(4 * len(range(number, slices, rounds)), "slice")  # with few ranges, two slices may share a task
        changes = own.groupBy("slice").applyInArrow(learn, "block int, change binary").groupBy("block").applyInArrow(add, "block int, change binary")
        model.weights = weights.copy()
        for row in changes.collect():  # all weights once
            change = np.frombuffer(row.change, np.float32).reshape(-1, WIDTH + 2)
            change = change[:, :-1] / np.maximum(change[:, -1:], 1)
            at = slice(row.block, row.block + len(change))
            model.weights.rows[at] += change[:, :-1]
            model.weights.steps[at] += change[:, -1]
    return model


def _hashes(text: bytes) -> np.ndarray:
    """Hashes of the lower-cased words, and 0 for the end."""
    words = text.translate(LOWER).split()
    return np.r_[np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64), 0]


def score(docs: DataFrame, learn_from: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every document.

    ``score`` is the model's log10 probability of the text.  ``base_score`` is that of a unigram
    model over words and ends of texts with half a count added; n_tokens and n_known (seen in
    training) count those.  Null and empty texts have one token, their end.  Rows that repeat
    doc_id and text are scored alike, each with its own row.  Both tables may come from ``encode``.
    """
    kind = _kind(ranks)
    if "token_ids" not in docs.columns:
        docs = encode(docs, ranks)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            if batch.num_rows:
                words, n = np.unique(np.concatenate([_hashes(t) for t in raw_bytes(batch.column("text"))]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n.astype(np.int64))], ["word", "n"])

    counts = store(learn_from.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = total + 0.5 * (distinct + 1)
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).orderBy("word").collect()
    words, seen = (np.array([r[k] for r in common], np.int64) for k in (0, 1))
    model = train(learn_from, ranks)

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the score and the common words' part for each text, and rows for its other words."""
        names = ["row", "word", "times", "n_tokens", "n_known", "base", "score"]
        for batch in pieces(batches, "text"):
            texts = raw_bytes(batch.column("text"))
            scores = model.score([np.frombuffer(ids, kind) for ids in batch.column("token_ids").to_pylist()]) if texts else []
            for row, text, scored in zip(batch.column("row").to_pylist(), texts, scores):
                own = _hashes(text)
                at = np.minimum(np.searchsorted(words, own), max(0, len(words) - 1))
                hit = words[at] == own if len(words) else np.zeros(len(own), bool)
                rest, times = np.unique(own[~hit], return_counts=True)
                n = len(rest) + 1
                base = np.log10((seen[at[hit]] + 0.5) / scale).sum() if len(words) else 0.0
                first = lambda x, kind: pa.array([x] + [None] * (n - 1), kind)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, row)),
                        pa.array([None, *rest.tolist()], pa.int64()),
                        pa.array([None, *times.tolist()], pa.int64()),
                        first(len(own), pa.int64()),
                        first(int(hit.sum()), pa.int64()),
                        first(float(base), pa.float64()),
                        first(float(scored), pa.float64()),
                    ],
                    names,
                )

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text", "token_ids")
    texts = keyed.select("row", "text", "token_ids")
    rows = store(
        texts.mapInArrow(look_up, "row bigint, word bigint, times bigint, n_tokens bigint, n_known bigint, base double, score double"),
        "looked-up",
    )
    n = F.coalesce("n", F.lit(0))
    rare = (
        rows.where("word IS NOT NULL")
        .join(counts, "word", "left")
        .dropDuplicates(["row", "word"])  # rows that repeat doc_id and text have the same key
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.log10((n + 0.5) / scale)).alias("rare_base"), F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    )
    texts = rows.where("word IS NULL").dropDuplicates(["row"]).join(rare, "row", "left")
    return keyed.select("doc_id", "row").join(texts, "row").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        "score",
    )
