"""Corpus jobs over the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    decontaminate,
    language_model,
    licenses,
    line_dedup,
    main_text,
    mixture,
    near_duplicates,
    nearest_vectors,
    quality,
    repeats,
    token_alignment,
    warc,
)
from strata.llm import periodic_runs as periodic
from strata.llm.common import in_fold
from strata.sources.tables import table_path
from strata.sources.workspace import new_workspace


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside verbatim quotes of benchmark items, and a digest of those items."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_matches(docs, _read(spark, data_dir, "benchmark"), "found")
    items = F.array_sort(F.array_distinct(F.filter("found.matches.item_id", lambda i: i.isNotNull())))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of three or more lines that occur earlier in the corpus."""
    return line_dedup.drop_repeated_lines(_read(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a training mix with target weights takes of each document, in training order."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixture.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "positions")


#: Documents that score less are of low quality.
LEAST_QUALITY = 0.3


def quality_model(spark: SparkSession, data_dir: str) -> quality.Model:
    """The quality classifier, learned without the fifth of documents held out for evaluation."""
    docs, labels = (_read(spark, data_dir, name).where(~in_fold("doc_id", 5, 0)) for name in ("documents", "labels"))
    return quality.train(docs.select("doc_id", "text"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability that it is of good quality, and whether it passes."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(spark, data_dir), "score")
    return scored.select(
        "doc_id",
        in_fold("doc_id", 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of near-duplicates, linked when 85 % of their three-word shingles agree."""
    found = near_duplicates.near_duplicates(_read(spark, data_dir, "documents"), words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest_vectors.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is read back of WARC archives that hold every page."""
    pages = _read(spark, data_dir, "pages")
    path = new_workspace(spark, "archives")
    warc.write_archives(pages, path)
    kind = dict(pages.dtypes)["page_id"]
    return warc.read_archives(spark, path, payloads=False).select(
        F.col("page_id").cast(kind),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without what surrounds it."""
    texts = main_text.extract(_read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: what is left without strings of 100 bytes that occur earlier, as a digest."""
    found = repeats.remove_repeats(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is to a language model that learned from four fifths of the documents."""
    ranks = language_model.load_ranks()
    docs = language_model.encode(_read(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    held_out = in_fold("doc_id", 5, 1)
    scored = language_model.score(docs, docs.where(~held_out), ranks)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many stretches repeat one passage, the strongest of them, and digests of all and of what stays."""
    found = periodic.find_runs(docs.select("doc_id", "text"), "found")
    listed = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = F.col("found.strongest")
    return found.select(
        "doc_id",
        F.size("found.runs").cast("long").alias("n_runs"),
        best.start.alias("start"),
        best.length.alias("length"),
        best.period.alias("period"),
        F.expr("1000 * found.strongest.length div found.strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: places of phrases that name a licence, and the licences of all notices found."""
    found = licenses.find_notices(_read(spark, data_dir, "documents").select("doc_id", "text"), result="found")
    named = F.filter("found.matches", lambda m: m.verbatim)

    def labels(matches) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")

    return found.select(
        "doc_id",
        "found.n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda m: m.first_word)).alias("first_word"),
        F.array_max(F.transform(named, lambda m: m.first_word)).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("found.matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found.matches", lambda m: m.containment)), F.lit(0.0)).alias("score"),
        F.col("found.matches").alias("places"),
    )


#: Files in the folder of tokenizers: a byte-level BPE and a sentence-piece model.
BYTE_BPE, PIECE_MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how the tokens of two tokenizers correspond, and how usual these links are in the corpus.

    ``tokenizers`` is the folder of their files; it defaults to the setting TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    ranks, model = (os.path.join(folder, name) for name in (BYTE_BPE, PIECE_MODEL))
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align(docs, ranks, model, "found").select(
        "doc_id",
        *(f"found.{n}" for n in ("n_a", "n_b", "n_groups", "n_links", "pairs", "copies")),
        F.when(F.col("found.n_a") > 0, F.sha2("found.groups", 256)).otherwise("").alias("groups_sha256"),
    )
    return token_alignment.count_links(aligned, token_alignment.piece_count(model)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
