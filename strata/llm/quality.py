"""Score text quality with a classifier learned from good examples and unlabelled text.

Trusted good documents are the positive examples; ordinary web text, good and bad
mixed, is the rest.  With an estimate of the share of good text (the class prior), the
risk on bad text follows without a single bad example: it is the risk on the mixture
less the good documents' part.  That estimate can't be negative in truth, so a step
that would push it below zero is turned back (non-negative unbiased risk).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.common import free_name, pieces, raw_bytes

#: The model is fitted on at most so many positive and so many unlabelled documents, those
#: with the smallest hashes of their keys.  Everything else covers all documents.
MOST_POSITIVE = 10_000
MOST_UNLABELLED = 20_000

#: Kinds of bytes: 0 lower case and non-ASCII letters, 1 upper case, 2 digits, 3 spaces,
#: 4 line ends, 5 punctuation of prose, 6 other symbols.
KINDS = np.array(
    [
        0 if 97 <= b <= 122 or b > 127 else
        1 if 65 <= b <= 90 else
        2 if 48 <= b <= 57 else
        4 if b in b"\r\n" else
        3 if b in b" \t" else
        5 if b in b".,;:'\"-()" else
        6
        for b in range(256)
    ],
    np.uint16,
)
N_KINDS = 7
N_FEATURES = N_KINDS**3 + 4


def features(text: bytes) -> np.ndarray:
    """How a text is written, in any language: shares of byte-kind triples, repetition and lengths.

    Empty texts have all features 0.
    """
    out = np.zeros(N_FEATURES, np.float32)
    if not text:
        return out
    kinds = KINDS[np.frombuffer(text, np.uint8)]
    if len(kinds) > 2:
        triples = (kinds[:-2] * N_KINDS + kinds[1:-1]) * N_KINDS + kinds[2:]
        out[:-4] = np.sqrt(np.bincount(triples, minlength=N_KINDS**3) / len(triples))
    words = text.split()
    if words:
        out[-4] = sum(map(eq, words, words[1:])) / len(words)
        out[-3] = np.sqrt(len(set(words)) / len(words))
        out[-2] = min(1.0, len(text) / len(words) / 20)
        out[-1] = min(1.0, np.log10(len(words)) / 5)
    return out


@dataclass
class Model:
    """A linear score on scaled features, and the line that turns it into a probability."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((x - self.mean) / self.scale @ self.weights + self.bias, -30, 30)))


def fit(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.02, decay: float = 1e-3
) -> Model:
    """Minimise the non-negative risk with logistic loss and Adam steps over all given rows.

    Without positive examples, or without unlabelled text, every score is the prior.
    """
    prior = min(max(prior, 0.01), 0.99)
    if not len(positive) or not len(unlabelled):
        width = positive.shape[1]
        return Model(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(prior / (1 - prior))), prior)
    mean = unlabelled.mean(0, dtype=np.float64).astype(np.float32)
    scale = unlabelled.std(0, dtype=np.float32) + np.float32(1e-2)

    def scaled(x):
        """Scaled features and a one for the bias, in single precision to spare the driver's memory."""
        out = np.ones((len(x), x.shape[1] + 1), np.float32)
        np.subtract(x, mean, out=out[:, :-1])
        out[:, :-1] /= scale
        return out

    p, u = scaled(positive), scaled(unlabelled)
    w = np.zeros(p.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        at_p, at_u = p @ w, u @ w
        good_p, good_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        as_good = p.T @ (good_p - 1) / len(p)  # gradient of the loss when called good
        negative = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        as_bad = u.T @ good_u / len(u) - prior * (p.T @ good_p) / len(p)
        gradient = (prior * as_good + as_bad if negative >= 0 else -as_bad).astype(np.float32)
        gradient[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= (rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return Model(mean, scale, w[:-1], float(w[-1]), prior)


def _feature_rows(docs: DataFrame) -> np.ndarray:
    """Features of a bounded set of documents, in the driver."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(t).tobytes() for t in raw_bytes(batch.column("text"))], pa.binary())], ["x"]
            )

    rows = [bytes(r.x) for r in docs.select("text").mapInArrow(run, "x binary").collect()]
    return np.frombuffer(b"".join(rows), np.float32).reshape(-1, N_FEATURES)


def train(docs: DataFrame, labels: DataFrame, most_positive: int = MOST_POSITIVE, most_unlabelled: int = MOST_UNLABELLED) -> Model:
    """Learn from ``labels`` (doc_id, quality) and the texts of ``docs``; give only rows that may be used.

    A document is a trusted positive if all its labels are 1.  The class prior is the share of
    such among the labelled documents.  Labels that are null, or have no document, are passed over.
    """
    judged = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("good"))
    prior = judged.agg(F.avg((F.col("good") == 1).cast("double"))).first()[0]

    def sample(keys: DataFrame, most: int, seed: int) -> np.ndarray:
        chosen = keys.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most).distinct()
        return _feature_rows(docs.join(F.broadcast(chosen), "doc_id", "left_semi"))  # at most ``most`` keys

    positive = sample(judged.where("good = 1").select("doc_id"), most_positive, 1)
    unlabelled = sample(docs.select("doc_id").where("doc_id IS NOT NULL"), most_unlabelled, 2)
    return fit(positive, unlabelled, 0.5 if prior is None else prior)


def score(docs: DataFrame, model: Model, result: str = "quality_score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each text is good.

    Rows are scored one by one from the whole text alone; null and empty texts get the
    score of a text without features.
    """
    if result in docs.columns:
        raise ValueError(f"docs already have a column {result}; name another for the result")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            x = np.array([features(t) for t in raw_bytes(batch.column("text"))]).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.probability(x), pa.float64())], [*batch.schema.names, result]
            )

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add(result, "double"))


def keep_good(docs: DataFrame, model: Model, least: float) -> DataFrame:
    """``docs`` whose score is ``least`` or more."""
    result = free_name(docs, "quality_score")
    return score(docs, model, result).where(F.col(result) >= least).select(*docs.columns)
