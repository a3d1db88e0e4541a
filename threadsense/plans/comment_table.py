"""A comment table that stays in one folder and is brought up to date by feed records.

The folder holds a whole table (``base``) and, for each run that changed it, the rows that the
run inserted or replaced (``changes``). A run looks up only the ids that its records offer and
writes only what changes, so its cost follows the feed and not the table. A change counts once
Spark has marked it complete: a stopped run leaves the table as it was, and can be repeated.
One run at a time may write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadsense.operators import comments as cm
from threadsense.sources import feed, stage

# What decides between two versions of a comment; the snapshot's have the offset -1.
VERSION = ["retrieved_on", "feed_offset"]
COLUMNS = [*cm.MERGED_COLUMNS, "feed_offset"]
LOG = "source_file string, lines long, valid_lines long, inserted long, replaced long, unchanged long, table_rows long"


class CommentTable:
    def __init__(self, spark: SparkSession, path: str, snapshot: DataFrame | None = None):
        """The table in ``path``; a new one starts from the latest version of each comment in ``snapshot``."""
        self.spark, self.path = spark, path
        if stage.latest_version(spark, f"{path}/base") is None:
            if snapshot is None:
                raise FileNotFoundError(f"no comment table in {path}")
            latest = cm.latest_comments(snapshot, with_copies=False)
            self._write_base(latest.withColumns({"origin": F.lit("snapshot"), "feed_offset": F.lit(-1).cast("long")}))

    def _write_base(self, rows: DataFrame) -> None:
        stage.write_version(rows.select(*COLUMNS), f"{self.path}/base")

    def _changes(self) -> list[str]:
        """Names of the complete changes since the whole table was last written."""
        base = stage.latest_version(self.spark, f"{self.path}/base").rsplit("/", 1)[1]
        names = [folder.rsplit("/", 1)[1] for folder in stage.complete_versions(self.spark, f"{self.path}/changes")]
        return [name for name in names if name > base]

    def rows(self, columns: list[str] = COLUMNS) -> DataFrame:
        """The table as it is now, one row per id."""
        base = stage.read_latest(self.spark, f"{self.path}/base")
        names = self._changes()
        if not names:
            return base.select(*columns)
        changed = self.spark.read.schema(base.schema).parquet(*[f"{self.path}/changes/{name}" for name in names])
        changed = cm.latest_versions(changed.select(*dict.fromkeys(["id", *VERSION, *columns])), "id", VERSION)
        return base.join(changed.select("id"), "id", "left_anti").select(*columns).unionAll(changed.select(*columns))

    def compact(self) -> None:
        """Write the whole table anew, which makes it faster to read after many changes."""
        self._write_base(self.rows())

    def apply(self, parsed: DataFrame) -> DataFrame:
        """Bring the table up to date with parsed feed lines and log what each of their source files did to it.

        Files count in the order of their names. Each offers its newest record per id, which is inserted if
        the id is new and replaces the stored row if it is newer: by ``retrieved_on``, then a feed record
        before the snapshot's, then by ``feed_offset``. All files are applied in one pass. Applying a file
        again changes nothing. Unusable lines are set aside with their reason.
        """
        name = stage.new_version_name()
        parsed.where("reason <> 'ok'").select("feed_offset", "received_at", "source_file", "line", "reason").write.parquet(f"{self.path}/quarantine/{name}")
        offers = (parsed.where("reason = 'ok'").groupBy("source_file", "id")
                  .agg(F.max(F.struct(*VERSION)).alias("version")))
        known = self.rows(["id", *VERSION]).join(offers.select("id"), "id", "left_semi")
        versions = known.select(F.lit(None).cast("string").alias("source_file"), "id", F.struct(*VERSION).alias("version")).unionAll(offers)
        in_order = Window.partitionBy("id").orderBy(F.col("source_file").asc_nulls_first())  # what is stored comes first
        stored = F.max("version").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        newest = F.max("version").over(Window.partitionBy("id"))
        outcome = (F.when(F.col("stored").isNull(), "inserted").when(F.col("version") > F.col("stored"), "replaced").otherwise("unchanged"))
        judged = stage.stored(versions.select("*", stored.alias("stored"), newest.alias("newest")).where("source_file is not null")
                              .select("source_file", "id", "version", outcome.alias("outcome"), (F.col("version") == F.col("newest")).alias("last")), "feed-outcomes")

        lines = parsed.groupBy("source_file").agg(F.count("*").alias("lines"), F.count_if(F.col("reason") == "ok").alias("valid_lines"))
        outcomes = ["inserted", "replaced", "unchanged"]
        counts = judged.groupBy("source_file").agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in outcomes])
        before = self.rows(["id"]).count()
        so_far = F.sum("inserted").over(Window.orderBy("source_file"))  # one row per file
        log = (lines.join(counts, "source_file", "left").fillna(0, outcomes)
               .withColumn("table_rows", so_far + before).orderBy("source_file"))
        log.write.parquet(f"{self.path}/log/{name}")

        won = judged.where("last and outcome <> 'unchanged'").select("id", "version.feed_offset")
        records = parsed.where("reason = 'ok'").withColumn("origin", F.lit("feed")).select(*COLUMNS)
        records.join(won, ["id", "feed_offset"], "left_semi").select(*COLUMNS).write.parquet(f"{self.path}/changes/{name}")
        return self.spark.read.schema(LOG).parquet(f"{self.path}/log/{name}")

    def quarantine(self) -> DataFrame:
        """Feed lines that could not be used, each once."""
        return self.spark.read.parquet(f"{self.path}/quarantine/*").dropDuplicates(["feed_offset"])


def parsed_feed(lines: DataFrame) -> DataFrame:
    """Feed lines parsed once and stored, as ``CommentTable.apply`` reads them several times."""
    return stage.stored(feed.parse_feed(lines), "parsed-feed")
