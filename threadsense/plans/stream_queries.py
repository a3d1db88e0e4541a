"""Streaming queries over the feed in a data folder, each run to completion in a fresh work folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadsense.operators import comments as cm
from threadsense.plans import feed_queries, training
from threadsense.session import fresh_work_dir
from threadsense.sources import tables
from threadsense.streaming import feed as streams


def _feed_source(data_dir: str) -> str:
    return tables.table_path(data_dir, "comment_feed")


def stream_parse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed records parsed by a checkpointed stream (invalid lines quarantined)."""
    work = fresh_work_dir(spark, "stream-parse")
    streams.parse_stream(spark, _feed_source(data_dir), work)
    return streams.parsed_records(spark, work)


def stream_merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept comment table after every micro-batch of arriving records has been upserted."""
    work = fresh_work_dir(spark, "stream-merge")
    table = feed_queries.comment_table(spark, data_dir, f"{work}/table")
    streams.merge_stream(spark, _feed_source(data_dir), work, table)
    return table.rows(cm.MERGED_COLUMNS)


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, valid lines, distinct ids and late lines per UTC hour of arrival."""
    work = fresh_work_dir(spark, "stream-hourly")
    streams.hourly_arrivals_stream(spark, _feed_source(data_dir), work)
    return streams.hourly_arrivals(spark, work)


def stream_daily_rates(spark: SparkSession, data_dir: str,
                       flagger: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Running daily rates over the newest version of each arriving comment, flagged by ``flagger``."""
    work = fresh_work_dir(spark, "stream-daily")
    streams.daily_rates_stream(spark, _feed_source(data_dir), work, flagger)
    return streams.daily_rates(spark, work)


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current flags of each arriving comment under a freshly trained and saved bundle."""
    work = fresh_work_dir(spark, "stream-score")
    training.train_and_save(spark, data_dir, f"{work}/bundle")
    streams.score_stream(spark, _feed_source(data_dir), work, f"{work}/bundle")
    return streams.current_scores(spark, work)


STREAM_HOURLY_ARRIVALS_SQL = feed_queries.PARSED_FEED_SQL + """
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS lines,
       count(*) FILTER (WHERE reason = 'ok') AS valid_lines,
       count(DISTINCT CASE WHEN reason = 'ok' THEN id END) AS distinct_ids,
       count(*) FILTER (WHERE reason = 'ok' AND created_utc < epoch(received_at) - 86400) AS late_lines
FROM parsed GROUP BY 1"""
