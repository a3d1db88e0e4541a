"""Batch queries over the raw comment feed: parsing, quarantine and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsense.operators import comments as cm
from threadsense.plans.comment_table import CommentTable, parsed_feed
from threadsense.session import fresh_work_dir
from threadsense.sources import feed, stage, tables


def parse_comment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the valid feed lines; invalid lines go to a quarantine table."""
    return _valid_part(_store_parsed(spark, data_dir, fresh_work_dir(spark, "parse")))


def _store_parsed(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Parse the feed once and store it split by status: valid records and the quarantine."""
    parsed = feed.parse_feed(tables.read_feed(spark, data_dir))
    tagged = parsed.withColumn("status", F.when(F.col("reason") == "ok", "valid").otherwise("quarantine"))
    stage.write_version(tagged, f"{work}/parsed", partition_by=["status"])
    return stage.read_latest(spark, f"{work}/parsed")


def _valid_part(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("status") == "valid").select(*feed.RECORD_COLUMNS)


def quarantine_part(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("status") == "quarantine").select(
        "feed_offset", "received_at", "source_file", "line", "reason")


def feed_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines per reason (ok included) with the first offset of each."""
    return feed.reject_reasons(feed.parse_feed(tables.read_feed(spark, data_dir)))


def comment_table(spark: SparkSession, data_dir: str, path: str | None = None) -> CommentTable:
    """The kept comment table in ``path``, or a new one that starts from the snapshot."""
    return CommentTable(spark, path or fresh_work_dir(spark, "comment-table"), tables.read_comments(spark, data_dir))


def merge_comment_feed(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The comment table after the feed's records were upserted; unusable lines are set aside.

    Given the folder of a ``table``, later runs update it, and the same feed leaves it unchanged.
    """
    kept = comment_table(spark, data_dir, table)
    kept.apply(parsed_feed(tables.read_feed(spark, data_dir)))
    return kept.rows(cm.MERGED_COLUMNS)


def apply_feed_files(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """What each feed file inserted, replaced or left alone in the comment table, which stays in its folder."""
    return comment_table(spark, data_dir, table).apply(parsed_feed(tables.read_feed(spark, data_dir)))


# The feed rules in portable SQL (DuckDB JSON functions): reason per line and typed fields.
_WHITE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]*"
PARSED_FEED_SQL = r"""
WITH j AS (
  SELECT feed_offset, received_at AT TIME ZONE 'UTC' AS received_at, line,
         CASE WHEN json_valid(line) AND json_type(CAST(line AS JSON)) = 'OBJECT'
              THEN CAST(line AS JSON) END AS o
  FROM comment_feed),
typed AS (
  SELECT feed_offset, received_at, line, o,
    CASE WHEN json_type(o, '$.id') = 'VARCHAR' THEN json_extract_string(o, '$.id') END AS id,
    CASE WHEN json_type(o, '$.link_id') = 'VARCHAR' THEN json_extract_string(o, '$.link_id') END AS link_id,
    CASE WHEN json_type(o, '$.parent_id') = 'VARCHAR' THEN json_extract_string(o, '$.parent_id') END AS parent_id,
    CASE WHEN json_type(o, '$.author') = 'VARCHAR' THEN json_extract_string(o, '$.author') END AS author,
    CASE WHEN json_type(o, '$.body') = 'VARCHAR' THEN json_extract_string(o, '$.body') END AS body,
    CASE WHEN json_type(o, '$.created_utc') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract(o, '$.created_utc') AS BIGINT) END AS created_utc,
    CASE WHEN json_type(o, '$.retrieved_on') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract(o, '$.retrieved_on') AS BIGINT) END AS retrieved_on,
    CASE WHEN json_type(o, '$.score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(o, '$.score') AS BIGINT)
         WHEN json_type(o, '$.score') = 'VARCHAR' AND regexp_full_match(json_extract_string(o, '$.score'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(o, '$.score') AS BIGINT) END AS score,
    CASE WHEN json_type(o, '$.author_flair_text') = 'VARCHAR'
         THEN json_extract_string(o, '$.author_flair_text') END AS author_flair_text,
    CASE WHEN json_type(o, '$.forum') = 'VARCHAR' THEN json_extract_string(o, '$.forum') END AS forum,
    CASE WHEN json_type(o, '$.edited') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(o, '$.edited') AS BIGINT)
         WHEN json_type(o, '$.edited') = 'DOUBLE'
         THEN TRY_CAST(trunc(CAST(json_extract(o, '$.edited') AS DOUBLE)) AS BIGINT) END AS edited,
    CASE WHEN json_type(o, '$.stickied') = 'BOOLEAN' THEN CAST(json_extract(o, '$.stickied') AS BOOLEAN) END AS stickied
  FROM j),
parsed AS (
  SELECT *, CASE WHEN line IS NULL OR regexp_full_match(line, '""" + _WHITE + r"""') THEN 'empty'
                 WHEN o IS NULL THEN 'not_json'
                 WHEN id IS NULL OR id = '' THEN 'no_id'
                 WHEN created_utc IS NULL OR retrieved_on IS NULL THEN 'bad_time'
                 ELSE 'ok' END AS reason
  FROM typed),
records AS (
  SELECT feed_offset, received_at, id, link_id, parent_id, author, body, created_utc, retrieved_on, score,
         author_flair_text, forum, edited, stickied
  FROM parsed WHERE reason = 'ok'),
merged AS (
  SELECT id, link_id, author, body, created_utc, retrieved_on, score, author_flair_text, forum, origin FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, src DESC, off DESC) AS rn FROM (
      SELECT id, link_id, author, body, created_utc, retrieved_on, score, author_flair_text, forum,
             'snapshot' AS origin, 0 AS src, -1 AS off FROM forum_comments
      UNION ALL
      SELECT id, link_id, author, body, created_utc, retrieved_on, score, author_flair_text, forum,
             'feed', 1, feed_offset FROM records) c) t
  WHERE rn = 1)
"""

PARSE_COMMENT_FEED_SQL = PARSED_FEED_SQL + "SELECT * FROM records"
FEED_REJECT_REASONS_SQL = PARSED_FEED_SQL + """
SELECT reason, count(*) AS lines, min(feed_offset) AS first_offset FROM parsed GROUP BY reason"""
MERGE_COMMENT_FEED_SQL = PARSED_FEED_SQL + "SELECT * FROM merged"
