"""What changed from week to week, and which days were not recorded properly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadsense.functions import keys
from threadsense.operators import text as text_ops
from threadsense.sources.stage import stored


def weekly_rising_terms(corpus: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms per week whose share of comments grew most against the week before.

    ``growth`` is the difference of the two shares in standard errors (a two-sample test of proportions).
    Weeks start on Monday, in UTC; one whose preceding week has no comments is left out.
    """
    week = F.date_trunc("week", keys.utc_date("created_utc")).cast("date").alias("week_start")

    def with_last_week(counts: DataFrame, now: str, before: str) -> DataFrame:
        """Each count next to that of the week before, or 0."""
        others = [c for c in counts.columns if c not in ("week_start", now)]
        in_order = Window.partitionBy(*others or [F.lit(0)]).orderBy("week_start")  # one row per week
        follows = F.lag("week_start").over(in_order) == F.date_sub("week_start", 7)
        return counts.withColumn(before, F.when(follows, F.lag(now).over(in_order)).otherwise(0))

    weeks = with_last_week(corpus.groupBy(week).agg(F.count("*").alias("n")), "n", "n0").where("n0 > 0")
    # Comments of the same time are counted in the same task: it then holds each term for a few weeks, not for all.
    by_time = corpus.select("created_utc", "body").repartitionByRange("created_utc")
    bags = text_ops.with_term_bag(by_time.select(week, "body"), "body", "terms", pad_empty=False)
    used = text_ops.explode_terms(bags, "terms", "term", distinct=True).where("term <> ''")
    terms = with_last_week(used.groupBy("week_start", "term").agg(F.count("*").alias("comments")), "comments", "comments0")

    share, share0 = F.col("comments") / F.col("n"), F.col("comments0") / F.col("n0")
    q = (F.col("comments") + F.col("comments0")) / (F.col("n") + F.col("n0"))
    growth = F.when(q == 1, 0.0).otherwise((share - share0) / F.sqrt(q * (1 - q) * (1 / F.col("n") + 1 / F.col("n0"))))
    grown = terms.join(weeks, "week_start").select("week_start", "term", "comments", share.alias("share"), growth.alias("growth"))
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("growth"), "term"))
    return (grown.withColumn("rank", place).where(F.col("rank") <= k)
            .select("week_start", F.col("rank").cast("int").alias("rank"), "term", "comments", "share", "growth").orderBy("week_start", "rank"))


def find_bad_days(comments: DataFrame, usual_least: int = 50, lost_share: float = 0.5, outlying: float = 3.5) -> DataFrame:
    """Days that the crawler partly lost or delivered again, judged by the same weekday up to four weeks away.

    A day is ``lost`` with less than ``lost_share`` of the usual comments, if these are ``usual_least`` or more.
    It is ``replayed`` if its share of repeated rows lies more than ``outlying`` robust standard deviations above
    the usual one. The thin tail of old comments, days with less than a tenth of the busiest one's, is not judged.
    """
    days = stored(comments.groupBy(keys.utc_date("created_utc").alias("day"))
                  .agg(F.count("*").alias("raw_rows"), F.count_distinct("id").alias("comments")), "days")
    most = F.max("comments").over(Window.partitionBy(F.lit(0)))  # one row per day
    span = days.where("day is not null").select("day", "comments", most.alias("most")).where("comments * 10 >= most").agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    span = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    days = (span.join(days, "day", "left").fillna(0, ["raw_rows", "comments"])
            .withColumn("replay_share", F.when(F.col("raw_rows") > 0, 1 - F.col("comments") / F.col("raw_rows"))))

    weeks = F.explode(F.array(*[F.lit(7 * k) for k in range(-4, 5) if k]))
    peers = days.select("*", weeks.alias("away")).select(
        F.date_add("day", F.col("away")).alias("day"), F.col("comments").alias("peer_comments"), F.col("replay_share").alias("peer_share"))
    usual = peers.groupBy("day").agg(F.median("peer_comments").alias("usual_comments"), F.median("peer_share").alias("usual_replay_share"))
    spread = (peers.join(usual, "day").groupBy("day")
              .agg(F.median(F.abs(F.col("peer_share") - F.col("usual_replay_share"))).alias("spread")))
    lost = (F.col("usual_comments") >= usual_least) & (F.col("comments") < lost_share * F.col("usual_comments"))
    noise = F.greatest(1.4826 * F.col("spread"), 1 / F.sqrt("raw_rows"))
    replayed = F.col("replay_share") - F.col("usual_replay_share") > outlying * noise
    return (days.join(usual, "day", "left").join(spread, "day", "left")
            .select("day", "raw_rows", "comments", "replay_share", "usual_comments", "usual_replay_share",
                    F.coalesce(lost, F.lit(False)).alias("lost"), F.coalesce(replayed, F.lit(False)).alias("replayed")).orderBy("day"))
