"""The whole study as restartable stages, plus ingest and report export.

Each stage is stored under the work folder in a folder named for what it was
built from: the files of its source tables and the stages it reads. A rerun in
the same work folder reuses every complete stage whose inputs are unchanged and
builds the others, so a stopped study resumes where it stopped and ends with the
results of a fresh run (samples, splits and folds are keyed, hence repeatable).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadsense.operators import comments as cm
from threadsense.operators import model as ml
from threadsense.operators import rates, trends
from threadsense.plans import training
from threadsense.session import fresh_work_dir
from threadsense.sources import reports, stage, tables


def reject_reason(name: str) -> Column:
    """Why a row of a source table cannot be used (NULL when it can)."""
    reason = F.when(F.col(tables.UNREADABLE).isNotNull(), F.lit("unreadable"))
    if name == "forum_comments":
        reason = reason.when(F.col("link_id").isNull(), F.lit("null_link_id")).when(F.col("body").isNull(), F.lit("null_body"))
    return reason


RATES_SCHEMA = T.StructType([T.StructField("date_created", T.DateType()),
                             T.StructField("pos", T.DoubleType()), T.StructField("neg", T.DoubleType())])

STAGES = {"forum_comments": "comments", "forum_posts": "posts", "comment_labels": "labels"}


def inputs(spark: SparkSession, data_dir: str, sources: dict[str, str] | None = None) -> dict[str, tuple[str, str]]:
    """Path and fingerprint of each source table: that of ``data_dir``, or the path that ``sources`` gives for it."""
    paths = {name: (sources or {}).get(name, tables.table_path(data_dir, name)) for name in STAGES}
    return {name: (path, stage.fingerprint(spark, path)) for name, path in paths.items()}


def ingest(spark: SparkSession, data_dir: str, work: str, sources: dict[str, str] | None = None) -> dict[str, tuple[DataFrame, bool]]:
    """Store the three source tables as stage tables with declared schemas.

    ``sources`` may name another path for a table: Parquet, or a raw delivery of
    JSON lines or CSV. Unreadable lines, and comment rows without a link id or a
    body, are set aside with their reason. Each table is written in one pass, split
    by a ``status`` column into the stored and rejected parts.
    """
    return _ingest(spark, inputs(spark, data_dir, sources), work)


def _ingest(spark: SparkSession, found: dict[str, tuple[str, str]], work: str) -> dict[str, tuple[DataFrame, bool]]:
    def one(name):
        path, built_from = found[name]

        def build():
            rows = tables.read_delivery(spark, name, path).withColumn("reject_reason", reject_reason(name))
            return rows.withColumn("status", F.when(F.col("reject_reason").isNull(), "stored").otherwise("rejected"))

        return stage.materialize(spark, f"{work}/{STAGES[name]}/{built_from}", build, partition_by=["status"])

    # The three tables are independent writes.
    with ThreadPoolExecutor(max_workers=len(found)) as pool:
        return dict(zip(found, pool.map(one, found)))


def readable(staged: DataFrame, name: str) -> DataFrame:
    """Every row that could be read, those without a link id or a body too."""
    return staged.where(F.col(tables.UNREADABLE).isNull()).select(*tables.SCHEMAS[name].fieldNames())


def stored_comments(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("status") == "stored").select(*tables.COMMENT_SCHEMA.fieldNames())


def rejected_comments(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("status") == "rejected")


def ingest_snapshots(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Ingest report: rows read, stored and rejected per source table.

    Given a ``work`` folder, stage tables that are complete there and up to date are reused.
    """
    staged = ingest(spark, data_dir, work or fresh_work_dir(spark, "ingest"))
    is_stored = F.col("status") == "stored"
    counts = [df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_read"), F.count_if(is_stored).alias("rows_stored"),
                     F.count_if(~is_stored).alias("rows_rejected")) for name, (df, _) in staged.items()]
    return reduce(DataFrame.unionAll, counts)


def ingest_deliveries(spark: SparkSession, sources: dict[str, str], work: str | None = None) -> DataFrame:
    """Store raw deliveries as stage tables and report, per table and column, rows, NULLs and characters.

    ``sources`` gives the path of each table's delivery, such as compressed JSON lines or CSV.
    ``characters`` is the total length of a string column and NULL for other types.
    """
    staged = _ingest(spark, inputs(spark, "", sources), work or fresh_work_dir(spark, "ingest"))

    def profile(name, df):
        columns = [F.struct(
            F.lit(field.name).alias("column_name"), F.count("*").alias("rows_stored"), F.count_if(F.col(field.name).isNull()).alias("nulls"),
            (F.coalesce(F.sum(F.char_length(field.name)), F.lit(0)) if field.dataType == T.StringType() else F.lit(None)).cast("long").alias("characters"))
            for field in tables.SCHEMAS[name]]
        return df.where("status = 'stored'").agg(F.array(*columns).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))

    return reduce(DataFrame.unionAll, [profile(name, df) for name, (df, _) in staged.items()])


def report_csv_export(spark: SparkSession, data_dir: str, scored: DataFrame) -> DataFrame:
    """Write the daily rates report as one CSV file and return the rows read back."""
    path = f"{fresh_work_dir(spark, 'report')}/rates_by_day"
    reports.write_report(rates.rates_by_day(scored), path, ["date_created"])
    return reports.read_report(spark, path, RATES_SCHEMA)


def find_bad_days(spark: SparkSession, data_dir: str, scored: DataFrame, path: str | None = None) -> DataFrame:
    """Every day with what the crawler lost or replayed; daily rates without the bad days are stored under ``path``."""
    days = trends.find_bad_days(tables.read_comments(spark, data_dir))
    bad = days.where("lost or replayed").select(F.col("day").alias("date_created"))
    stage.write_version(rates.rates_by_day(scored).join(bad, "date_created", "left_anti"), path or f"{fresh_work_dir(spark, 'good-days')}/rates_by_day")
    return days


def _report_tables(scored: DataFrame, regions: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    return {
        "rates_overall": (rates.rates_overall(scored), []),
        "rates_by_day": (rates.rates_by_day(scored), ["date_created"]),
        "rates_by_weekday": (rates.rates_by_weekday(scored), ["weekday"]),
        "rates_by_region": (rates.rates_by_region(scored, regions), ["state"]),
        "rates_by_comment_score": (rates.rates_by_comment_score(scored), ["comments_score"]),
        "rates_by_post_score": (rates.rates_by_post_score(scored), ["submission_score"]),
        "top_positive_titles": (rates.top_positive_titles(scored), ["rank"]),
        "top_negative_titles": (rates.top_negative_titles(scored), ["rank"]),
    }


def run_study(spark: SparkSession, data_dir: str, work: str, stop_after: str | None = None,
              sources: dict[str, str] | None = None) -> list[tuple[str, str, bool, str]]:
    """Run (or resume) the study in ``work``; returns (stage, item, reused, path) for each stored item.

    ``sources`` is as in ``ingest``. ``stop_after`` ends the run after the named stage, as a stop would.
    """
    found = inputs(spark, data_dir, sources)
    staged = _ingest(spark, found, work)
    log = [(STAGES[name], name, reused, f"{work}/{STAGES[name]}/{found[name][1]}") for name, (_, reused) in staged.items()]
    if stop_after in STAGES.values():
        return log
    # The latest version is chosen among all readable rows: one without a body or link replaces an older one too.
    comments, posts, labels = (readable(staged[name][0], name) for name in STAGES)
    comments_from, posts_from, labels_from = (found[name][1] for name in STAGES)

    bags_from = stage.combined(labels_from, comments_from)
    bags_path = f"{work}/labelled_terms/{bags_from}"
    bags, reused = stage.materialize(spark, bags_path, lambda: cm.labelled_term_bags(labels, comments))
    log.append(("labelled_terms", "labelled_terms", reused, bags_path))
    if stop_after == "labelled_terms":
        return log

    bundle = f"{work}/model/{bags_from}"
    reused = stage.latest_version(spark, bundle, ml.BUNDLE_MARKER) is not None
    if not reused:
        model, _ = training.train_model(bags)
        model.save(spark, bundle)
    log += [("model", head, reused, bundle) for head in ("positive", "negative")]
    if stop_after == "model":
        return log

    corpus_from = stage.combined(comments_from, posts_from)
    corpus_path = f"{work}/corpus/{corpus_from}"
    corpus, reused = stage.materialize(spark, corpus_path, lambda: cm.corpus_from_snapshots(comments, posts))
    log.append(("corpus", "corpus", reused, corpus_path))
    if stop_after == "corpus":
        return log

    def build_scored():
        sample = corpus.where(training.sampling.sample_predicate("comment_id"))
        return training.score_table(ml.SentimentModel.load(spark, bundle), sample)

    scored_from = stage.combined(bags_from, corpus_from)
    scored_path = f"{work}/scored/{scored_from}"
    scored, reused = stage.materialize(spark, scored_path, build_scored)
    log.append(("scored", "scored", reused, scored_path))
    if stop_after == "scored":
        return log

    regions = tables.read_regions(spark, data_dir)
    reports_from = stage.combined(scored_from, stage.fingerprint(spark, tables.table_path(data_dir, "region_names")))

    def one_report(item):
        name, (report, order) = item
        path = f"{work}/reports/{name}/{reports_from}"
        reused = stage.latest_version(spark, path) is not None
        if not reused:
            reports.write_report(report, path, order)
        return ("reports", name, reused, path)

    # The eight reports are small independent jobs over the stored scores.
    with ThreadPoolExecutor(max_workers=4) as pool:
        log += list(pool.map(one_report, _report_tables(scored, regions).items()))
    return log


def stage_summary(spark: SparkSession, log: list[tuple[str, str, bool, str]]) -> DataFrame:
    """One row per stage of a run: ``action`` (built or reused), its rows and where it is stored.

    The rows of the model are its heads, those of the reports the reports.
    """
    entries = {}
    for name, _, reused, path in log:
        entries.setdefault(name, []).append((reused, path))

    def one(name):
        items = entries[name]
        path, rows = items[0][1], len(items)
        if name == "reports":
            path = path.rsplit("/", 2)[0]
        elif name != "model":
            stored = spark.read.schema("status string").parquet(stage.latest_version(spark, path))
            rows = (stored.where("status = 'stored'") if name in STAGES.values() else stored).count()
        return name, "reused" if all(reused for reused, _ in items) else "built", rows, path

    with ThreadPoolExecutor(max_workers=4) as pool:
        return spark.createDataFrame(list(pool.map(one, entries)), "stage string, action string, rows bigint, path string")


def sentiment_study(spark: SparkSession, data_dir: str, work: str | None = None, sources: dict[str, str] | None = None) -> DataFrame:
    """The whole study; one row per stage.

    Given a ``work`` folder, it reuses the stages stored there whose inputs are unchanged.
    """
    return stage_summary(spark, run_study(spark, data_dir, work or fresh_work_dir(spark, "study"), sources=sources))


def resume_sentiment_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a study after training and resume it; one row per stage, telling which were reused."""
    work = fresh_work_dir(spark, "resume")
    run_study(spark, data_dir, work, stop_after="model")
    return sentiment_study(spark, data_dir, work)


INGEST_SNAPSHOTS_SQL = """
SELECT 'forum_comments' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE link_id IS NOT NULL AND body IS NOT NULL) AS rows_stored,
       count(*) FILTER (WHERE link_id IS NULL OR body IS NULL) AS rows_rejected
FROM forum_comments
UNION ALL SELECT 'forum_posts', count(*), count(*), 0 FROM forum_posts
UNION ALL SELECT 'comment_labels', count(*), count(*), 0 FROM comment_labels
"""
