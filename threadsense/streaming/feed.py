"""Continuous processing of the comment feed with Structured Streaming.

Every job reads feed files as a stream with a declared schema, keeps its
progress in a checkpoint folder under the shared checkpoint root, and writes
through Spark's file sink, whose commit log makes each micro-batch visible
exactly once - so a stop and restart neither loses nor repeats a line.

Where a result keeps only the latest version of each comment, two patterns
are used:

* merge on read - the stream appends typed records; the current table is the
  latest version per id over everything appended, computed by one grouped
  aggregation. The choice (greatest ``retrieved_on``, then ``feed_offset``) is
  idempotent and order-free, so replays, late lines and batch boundaries
  cannot change the result.
* state store - for running daily rates, a streaming aggregation keeps the
  newest version of each comment in Spark's checkpointed state and emits the
  comments each micro-batch changed, so every comment is counted once, in its
  newest version, even when a later version moves it to another day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadsense.functions import keys
from threadsense.operators import comments as cm
from threadsense.operators import model as ml
from threadsense.operators import text as text_ops
from threadsense.plans.comment_table import CommentTable, parsed_feed
from threadsense.sources import feed, stage, tables


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream: ``source`` is a folder of feed files or a single feed file."""
    reader = spark.readStream.schema(tables.FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if stage.is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(writer, checkpoint: str, trigger: str | None = None) -> StreamingQuery | None:
    """Start a checkpointed query.

    With no ``trigger`` it processes everything available and returns when done
    (a batch-style run that resumes from the checkpoint next time); with a
    processing-time ``trigger`` such as ``"1 minute"`` it keeps running and the
    query handle is returned.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        return writer.trigger(processingTime=trigger).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


# --- parsing -------------------------------------------------------------------------

def parse_stream(spark: SparkSession, source: str, out_dir: str,
                 max_files_per_trigger: int | None = None, trigger: str | None = None) -> StreamingQuery | None:
    """Parse arriving lines; valid records and quarantined lines land in one partitioned sink."""
    parsed = feed.parse_feed(read_feed_stream(spark, source, max_files_per_trigger))
    tagged = parsed.withColumn("status", F.when(F.col("reason") == "ok", "valid").otherwise("quarantine"))
    return _run(tagged.writeStream.format("parquet").option("path", f"{out_dir}/parsed").partitionBy("status"),
                f"{out_dir}/_checkpoints/parse", trigger)


def parsed_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/parsed").where(F.col("status") == "valid").select(*feed.RECORD_COLUMNS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/parsed").where(F.col("status") == "quarantine") \
                .select("feed_offset", "received_at", "source_file", "line", "reason")


# --- merging -------------------------------------------------------------------------

def merge_stream(spark: SparkSession, source: str, out_dir: str, table: CommentTable,
                 max_files_per_trigger: int | None = None, trigger: str | None = None) -> StreamingQuery | None:
    """Upsert the records of each micro-batch into a kept comment table. A batch that is replayed changes nothing."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.apply(parsed_feed(batch))

    return _run(read_feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(upsert),
                f"{out_dir}/_checkpoints/merge", trigger)


def merged_table(spark: SparkSession, snapshot: DataFrame, out_dir: str) -> DataFrame:
    """The comment table with every record appended so far upserted into it."""
    return cm.merge_latest(snapshot, parsed_records(spark, out_dir))


def compact(spark: SparkSession, snapshot: DataFrame, out_dir: str) -> DataFrame:
    """Store the current merged table as a new version and return it read back."""
    stage.write_version(merged_table(spark, snapshot, out_dir), f"{out_dir}/comments")
    return stage.read_latest(spark, f"{out_dir}/comments")


# --- hourly arrivals -----------------------------------------------------------------

def hourly_arrivals_stream(spark: SparkSession, source: str, out_dir: str,
                           max_files_per_trigger: int | None = None,
                           trigger: str | None = None) -> list[StreamingQuery | None]:
    """Per arrival hour: lines, valid lines and late lines (counts), and distinct valid ids.

    The counts are a streaming aggregation over hour windows; each micro-batch
    emits the updated windows, appended with the batch id, and the newest
    emission of a window is its current value. Hour windows are few (one per
    hour of arrival) so no watermark is needed and a line that arrives days
    late still counts in its own window. Distinct ids come from a streaming
    de-duplication of (window, id) pairs written through an exactly-once sink.
    """
    parsed = feed.parse_feed(read_feed_stream(spark, source, max_files_per_trigger))
    valid = F.col("reason") == "ok"
    late = valid & (F.col("created_utc") < F.unix_micros(F.col("received_at")) / 1e6 - F.lit(keys.SECONDS_PER_DAY))
    lines = parsed.select(F.window("received_at", "1 hour").start.alias("window_start"), "id",
                          valid.cast("int").alias("valid"), late.cast("int").alias("late"))
    counts = lines.groupBy("window_start").agg(F.count(F.lit(1)).alias("lines"),
                                               F.sum("valid").cast("long").alias("valid_lines"),
                                               F.sum("late").cast("long").alias("late_lines"))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out_dir}/hour_counts")

    first = _run(counts.writeStream.outputMode("update").foreachBatch(append_batch),
                 f"{out_dir}/_checkpoints/counts", trigger)
    pairs = lines.where(F.col("valid") == 1).select("window_start", "id").dropDuplicates(["window_start", "id"])
    second = _run(pairs.writeStream.format("parquet").option("path", f"{out_dir}/hour_ids"),
                  f"{out_dir}/_checkpoints/ids", trigger)
    return [first, second]


def hourly_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = spark.read.parquet(f"{out_dir}/hour_counts").distinct()
    newest = counts.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    current = counts.join(newest, ["window_start", "batch_id"]).drop("batch_id")
    ids = spark.read.parquet(f"{out_dir}/hour_ids").groupBy("window_start") \
               .agg(F.count(F.lit(1)).alias("distinct_ids"))
    return current.join(ids, "window_start", "left").select(
        "window_start", "lines", "valid_lines",
        F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("long").alias("distinct_ids"), "late_lines")


# --- running daily rates -------------------------------------------------------------

LATEST_FIELDS = ["retrieved_on", "feed_offset", "day", "kept", "is_pos", "is_neg"]


def daily_rates_stream(spark: SparkSession, source: str, out_dir: str,
                       flagger: Callable[[DataFrame], DataFrame],
                       max_files_per_trigger: int | None = None,
                       trigger: str | None = None) -> StreamingQuery | None:
    """Running daily rates over the newest version of each arriving comment.

    ``flagger`` adds ``is_pos`` and ``is_neg`` to records (a model bundle's
    scorer, for instance). A streaming aggregation keeps, in the state store,
    the newest version of every comment (greatest ``retrieved_on``, then
    ``feed_offset``); each micro-batch emits the comments it changed, and the
    emissions are appended with their batch id. A comment's newest emission is
    its current version, so a later version replaces an earlier one even when
    it moves the comment to another day, and no line is ever dropped for being
    late. Replayed batches re-append identical rows, which reading ignores.
    Comments whose newest version has no usable body are not counted.
    """
    records = feed.valid_records(feed.parse_feed(read_feed_stream(spark, source, max_files_per_trigger)))
    kept = F.coalesce(cm.usable_body("body"), F.lit(False))
    flagged = flagger(records.withColumn("kept", kept))
    prepared = flagged.select(
        "id", "retrieved_on", "feed_offset", "kept",
        F.floor(F.col("created_utc") / F.lit(keys.SECONDS_PER_DAY)).cast("int").alias("day"),
        F.when(F.col("kept"), F.col("is_pos")).otherwise(0).cast("int").alias("is_pos"),
        F.when(F.col("kept"), F.col("is_neg")).otherwise(0).cast("int").alias("is_neg"))
    latest = prepared.groupBy("id").agg(
        F.max_by(F.struct(*LATEST_FIELDS), F.struct("retrieved_on", "feed_offset")).alias("v"))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("id", "v.*", F.lit(batch_id).alias("batch_id")) \
             .write.mode("append").parquet(f"{out_dir}/latest_log")

    return _run(latest.writeStream.outputMode("update").foreachBatch(append_batch),
                f"{out_dir}/_checkpoints/daily", trigger)


def daily_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    log = spark.read.parquet(f"{out_dir}/latest_log")
    current = cm.latest_versions(log.select("id", "batch_id", *LATEST_FIELDS), "id", ["batch_id"])
    counted = current.where(F.col("kept"))
    return counted.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.avg("is_pos").alias("pos"), F.avg("is_neg").alias("neg")
    ).select(F.date_from_unix_date("day").alias("date_created"), "n", "pos", "neg").orderBy("date_created")


# --- scoring -------------------------------------------------------------------------

def score_stream(spark: SparkSession, source: str, out_dir: str, bundle_dir: str,
                 max_files_per_trigger: int | None = None, trigger: str | None = None) -> StreamingQuery | None:
    """Score each arriving valid record with the saved bundle (loaded once for the run)."""
    model = ml.SentimentModel.load(spark, bundle_dir)
    records = feed.valid_records(feed.parse_feed(read_feed_stream(spark, source, max_files_per_trigger)))
    bags = text_ops.with_term_bag(records, "body", "terms", keep_text=True)
    bags = bags.withColumn("terms", F.coalesce(F.col("terms"), F.array().cast("array<string>")))
    scored = model.score(bags, "terms")
    has_body = F.col("body").isNotNull()
    out = scored.select(
        "id", "feed_offset", "retrieved_on", "created_utc", has_body.alias("has_body"),
        F.when(has_body, F.col("p_pos")).alias("p_pos"), F.when(has_body, F.col("p_neg")).alias("p_neg"),
        F.when(has_body, F.col("is_pos")).alias("is_pos"), F.when(has_body, F.col("is_neg")).alias("is_neg"))
    return _run(out.writeStream.format("parquet").option("path", f"{out_dir}/scored"),
                f"{out_dir}/_checkpoints/score", trigger)


def current_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Newest scored version per comment; comments whose newest body is NULL drop."""
    scored = spark.read.parquet(f"{out_dir}/scored")
    latest = cm.latest_versions(scored, "id", ["retrieved_on", "feed_offset"])
    return latest.where(F.col("has_body")).select("id", "created_utc", "p_pos", "p_neg", "is_pos", "is_neg")
