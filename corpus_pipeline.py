"""Prepare a document corpus for training: drop toxic texts, near copies and benchmark passages, then tokenize.

``run`` applies ``STAGES`` to the ``documents`` of a corpus folder. Each stage's result
is written to the shared work folder and read back as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsense.llm import decontamination, near_copies, toxicity, word_bpe
from threadsense.llm.batches import keep_rows
from threadsense.llm.staging import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model, learnt from the folder's labels, does not reject.

    It learns from the documents it is given. Without any labelled one it rejects nothing.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = spark.sparkContext.broadcast(toxicity.Scorer(toxicity.fit(toxicity.labelled_texts(docs, labels))))
    return keep_rows(docs, "text", lambda texts: model.value.scores(texts) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id; one without an id only if all lack it.

    ``docs`` is read from files: a row's place in them tells it from others with the same id.
    """
    at = docs.metadataColumn("_metadata")
    place = F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"], at["file_path"].alias("file"), at["row_index"].alias("row"))
    groups = near_copies.near_copy_components(docs.select(place.alias("place"), "text"), id_column="place")
    copies = groups.where("component_id <> place").select("place.file", "place.row")
    return docs.join(copies, (at["file_path"] == copies["file"]) & (at["row_index"] == copies["row"]), "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no item of the folder's benchmark."""
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return word_bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("benchmark passages", drop_benchmark_passages), ("tokens", tokenize)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
