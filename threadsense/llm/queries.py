"""The operators of this package applied to the tables of a corpus folder.

Each function takes a session and a folder that holds ``documents``, ``pages``,
``embeddings``, ``labels`` and ``benchmark`` as Parquet, and reads whole tables.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsense.llm import (byte_bpe, decontamination, lattice, licenses, main_text, near_copies, token_counts, topk, toxicity,
                             url_templates, word_bpe)

CONTEXT_TOKENS = 4096
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(column: str, folds: int) -> str:
    return f"pmod(crc32(cast({column} as string)), {folds})"


def lattice_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under piece lattices learnt from six sevenths of them."""
    scores = lattice.score_texts(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"), trained=f"{_fold('doc_id', 7)} <> 2")
    return scores.select("doc_id", F.expr(f"{_fold('doc_id', 7)} = 2").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return topk.top_products(_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be crawled, by rule or by the template of their path."""
    return url_templates.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document; the score is 1 for a whole notice and 0.5 for a phrase alone."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    phrases = F.filter("matches", lambda m: m["phrase"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda m: m["first_word"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda m: m["first_word"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.when(F.exists("matches", lambda m: ~m["phrase"]), 1.0).when(F.size("matches") > 0, 0.5).otherwise(0.0).alias("score"))


def piece_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copy_components(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    labels = labels.where(f"{_fold('doc_id', 5)} <> 0").select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score(docs, toxicity.fit(toxicity.labelled_texts(docs, labels)))
    return scores.select("doc_id", F.expr(f"{_fold('doc_id', 5)} = 0").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = word_bpe.encode_and_decode(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes that they decode to."""
    coded = byte_bpe.encode(_table(spark, folder, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"), decoded=True)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark."""
    return decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    texts = main_text.extract_main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), main_text.fit_trees(pages), id_column="page")
    return texts.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
