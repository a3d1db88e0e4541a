"""Declared schemas and readers for the forum tables.

Every reader takes a folder and reads ``<folder>/<table>.parquet`` (a file or
a folder of part files) with a fixed schema, so nothing is inferred: columns
missing from the files read as NULL and extra columns are ignored. Parquet
scans prune to the columns a query uses and take pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("author_flair_text", T.StringType()),
    T.StructField("forum", T.StringType()),
    T.StructField("controversiality", T.IntegerType()),
    T.StructField("gilded", T.IntegerType()),
    T.StructField("edited", T.LongType()),
    T.StructField("distinguished", T.StringType()),
    T.StructField("stickied", T.BooleanType()),
])

POST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("forum", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("is_self", T.BooleanType()),
    T.StructField("over_18", T.BooleanType()),
    T.StructField("link_flair_text", T.StringType()),
    T.StructField("stickied", T.BooleanType()),
])

LABEL_SCHEMA = T.StructType([
    T.StructField("input_id", T.StringType()),
    T.StructField("labeldem", T.IntegerType()),
    T.StructField("labelgop", T.IntegerType()),
    T.StructField("labeldjt", T.IntegerType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

REGION_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("kind", T.StringType()),
])

SCHEMAS = {
    "forum_comments": COMMENT_SCHEMA,
    "forum_posts": POST_SCHEMA,
    "comment_labels": LABEL_SCHEMA,
    "comment_feed": FEED_SCHEMA,
    "region_names": REGION_SCHEMA,
}


# Holds the raw line where a delivery's line could not be read with the declared types.
UNREADABLE = "unreadable_line"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the forum tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_comments")


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_posts")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_labels")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_feed")


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_names")


def read_delivery(spark: SparkSession, name: str, path: str) -> DataFrame:
    """A table as delivered, with its declared columns and ``unreadable_line``, NULL for lines that could be read.

    The file or folder name tells the format: JSON lines (``.json``, ``.jsonl``), CSV with a
    header line (``.csv``), each also compressed (``.bz2``, ``.gz``, ``.zst``), or else Parquet.
    """
    plain = path.rstrip("/").lower()
    for ending in (".bz2", ".gz", ".zst"):
        plain = plain.removesuffix(ending)
    schema = SCHEMAS[name]
    if plain.endswith((".json", ".jsonl")):
        return read_json(spark, path, schema)
    if plain.endswith(".csv"):
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path).withColumn(UNREADABLE, F.lit(None).cast("string"))


def _with_unreadable(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(UNREADABLE, T.StringType())])


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines with declared types; lines that do not fit are kept whole in ``unreadable_line``."""
    return spark.read.schema(_with_unreadable(schema)).option("columnNameOfCorruptRecord", UNREADABLE).json(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header line and declared types; lines that do not fit are kept whole in ``unreadable_line``.

    Quoted values may hold line breaks and doubled quotes; a quoted empty value is empty text, a bare one NULL.
    """
    return (spark.read.schema(_with_unreadable(schema)).option("columnNameOfCorruptRecord", UNREADABLE)
            .options(header="true", multiLine="true", escape='"', nullValue="\0").csv(path))  # by default empty text reads as NULL too
