"""Sentiment-rate reports over a scored table (``is_pos`` and ``is_neg`` flags).

A rate is the mean of a 0/1 flag over a group. The two heads are
independent, so a comment can be both positive and negative, or neither.
Every report is one grouped aggregation: partial aggregates are formed on the
map side and only one small record per group and task crosses the shuffle,
so hot groups (a megathread, a very busy day) cost no more than cold ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadsense.functions import keys
from threadsense.functions.text import normalize_whitespace

# The day the crawler re-read part of, removed from the plotted daily series.
BAD_DAYS = ["2018-12-31"]
# Colour ranges of the three state maps: positive, negative and net rate.
POS_RANGE = (0.33, 0.45)
NEG_RANGE = (0.85, 0.95)
NET_RANGE = (-0.7, -0.4)


def _rates(with_count: str | None = None, pos: str = "pos", neg: str = "neg") -> list[Column]:
    aggs = []
    if with_count:
        aggs.append(F.count(F.lit(1)).alias(with_count))
    aggs += [F.avg("is_pos").alias(pos), F.avg("is_neg").alias(neg)]
    return aggs


def sentiment_rates(scored: DataFrame, by: list[Column | str], count_as: str | None = None) -> DataFrame:
    """Positive and negative rates per group of ``by``."""
    return scored.groupBy(*by).agg(*_rates(count_as))


def rates_overall(scored: DataFrame) -> DataFrame:
    """One row: share of rows flagged positive and negative (NULL for no rows)."""
    return scored.agg(*_rates())


def rates_by_day(scored: DataFrame, tz: str = "UTC", with_count: bool = False,
                 date_col: str = "date_created") -> DataFrame:
    """Rates per calendar day of ``created_utc`` in ``tz``, ascending; empty days absent."""
    out = sentiment_rates(scored, [keys.local_date("created_utc", tz).alias(date_col)],
                          "n" if with_count else None)
    cols = [date_col] + (["n"] if with_count else []) + ["pos", "neg"]
    return out.select(*cols).orderBy(date_col)


def rates_by_weekday(scored: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rates per day of week, 1 = Sunday to 7 = Saturday."""
    return sentiment_rates(scored, [keys.weekday("created_utc", tz).alias("weekday")])


def region_names(regions: DataFrame, kinds: tuple[str, ...] = ("state", "district")) -> DataFrame:
    """Names of the regions of the given kinds (a fixed reference list of a few dozen rows)."""
    return regions.where(F.col("kind").isin(*kinds)).select(F.col("name").alias("__region")).distinct()


def keep_regions(scored: DataFrame, regions: DataFrame, col: str = "author_flair_text",
                 kinds: tuple[str, ...] = ("state", "district")) -> DataFrame:
    """Rows whose flair equals a region name exactly (no trimming, case folding or codes).

    The region list is a fixed reference table of a few dozen names, so it is
    broadcast and the scored table is filtered without a shuffle.
    """
    names = F.broadcast(region_names(regions, kinds))
    return scored.join(names, F.col(col) == F.col("__region"), "left_semi")


def rates_by_region(scored: DataFrame, regions: DataFrame, with_count: bool = False) -> DataFrame:
    """Rates per state or District of Columbia named exactly in the flair."""
    kept = keep_regions(scored, regions)
    out = sentiment_rates(kept, [F.col("author_flair_text").alias("state")],
                          "n" if with_count else None)
    return out.select("state", *(["n"] if with_count else []), "pos", "neg")


def rates_by_normalized_region(scored: DataFrame, regions: DataFrame, kinds: tuple[str, ...] = ("state", "district")) -> DataFrame:
    """Rates per region named in the flair by name or postal code, whatever its case and padding.

    ``n_exact`` counts the rows that ``rates_by_region`` would match too.
    """
    kept = regions.where(F.col("kind").isin(*kinds)).select(F.col("name").alias("state"), "code")
    names = kept.select("state", F.explode(F.array(F.lower("state"), F.lower("code"))).alias("__named")).distinct()
    flair = F.lower(F.regexp_replace(normalize_whitespace("author_flair_text"), "^ | $", ""))
    return (scored.join(names, flair == F.col("__named")).groupBy("state")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("author_flair_text") == F.col("state")).alias("n_exact"),
                 *_rates()))


def thread_sentiment(scored: DataFrame) -> DataFrame:
    """Rates and comment count per thread; threads that share a title stay apart."""
    return scored.groupBy(keys.post_key("link_id").alias("thread_id")).agg(
        F.first("title").alias("title"), *_rates("comments"))


def rates_by_day_and_region(scored: DataFrame, regions: DataFrame) -> DataFrame:
    """Rates and row count per (UTC day, state flair)."""
    kept = keep_regions(scored, regions)
    out = sentiment_rates(kept, [keys.utc_date("created_utc").alias("date_created"),
                                 F.col("author_flair_text").alias("state")], "n")
    return out.select("date_created", "state", "n", "pos", "neg")


def rate_margins(sample: DataFrame, regions: DataFrame, z: float = 1.96) -> DataFrame:
    """Rates of a sample overall and per day, weekday and state, with bounds for the same rates of all comments.

    ``net`` is the mean of ``is_pos - is_neg``. The bounds are those of the normal distribution after half a comment
    was added for each combination of the two flags, which keeps them honest for small groups and rates near 0 or 1.
    They follow from four counts per group, so they are the same in every run.
    """
    names = region_names(regions)
    counts = (sample.join(names, F.col("author_flair_text") == F.col("__region"), "left")
              .groupBy(keys.utc_date("created_utc").alias("day"), F.col("__region").alias("state"), "is_pos", "is_neg").agg(F.count("*").alias("n")))
    groups = {"overall": F.lit("all"), "day": F.col("day").cast("string"), "weekday": F.dayofweek("day").cast("string"), "state": F.col("state")}
    named = F.explode(F.array(*[F.struct(F.lit(k).alias("report"), v.alias("group_name")) for k, v in groups.items()]))
    grouped = counts.select(named.alias("g"), "is_pos", "is_neg", "n").where("g.group_name is not null").groupBy("g.report", "g.group_name")
    sums = grouped.agg(F.sum("n").alias("n"), *[F.sum(F.when((F.col("is_pos") == p) & (F.col("is_neg") == q), F.col("n")).otherwise(0)).alias(f"c{p}{q}")
                                                for p in (0, 1) for q in (0, 1)])

    def measure(name, value):
        cells = [(value(p, q), F.col(f"c{p}{q}")) for p in (0, 1) for q in (0, 1)]
        total = F.col("n") + 2
        mean = sum((v * (c + 0.5) for v, c in cells), F.lit(0.0)) / total
        square = sum((v * v * (c + 0.5) for v, c in cells), F.lit(0.0)) / total
        error = z * F.sqrt((square - mean * mean) / total)
        rate = sum((v * c for v, c in cells), F.lit(0)) / F.col("n")
        return F.struct(F.lit(name).alias("measure"), rate.alias("rate"), F.least(rate, mean - error).alias("low"), F.greatest(rate, mean + error).alias("high"))

    measures = F.array(measure("pos", lambda p, q: p), measure("neg", lambda p, q: q), measure("net", lambda p, q: p - q))
    return sums.select("report", "group_name", "n", F.inline(measures)).select("report", "group_name", "measure", "n", "rate", "low", "high")


def rates_by_comment_score(scored: DataFrame) -> DataFrame:
    """Rates per exact comment score; NULL scores form one group."""
    return sentiment_rates(scored, ["comments_score"])


def rates_by_post_score(scored: DataFrame) -> DataFrame:
    """Rates per exact post score, weighted by comment."""
    return sentiment_rates(scored, ["submission_score"])


def rates_by_title(scored: DataFrame) -> DataFrame:
    """Rates and comment count per exact title; posts sharing a title merge."""
    return scored.groupBy("title").agg(
        F.avg("is_pos").alias("pct_pos"), F.avg("is_neg").alias("pct_neg"),
        F.count(F.lit(1)).alias("count"))


def top_titles(by_title: DataFrame, rate: str, k: int = 10) -> DataFrame:
    """The ``k`` titles with the highest ``rate``; ties by count (desc) then title (asc, NULL last).

    Spark runs the ordered limit as a per-partition top-k followed by a merge
    of k rows per partition, never a full sort.
    """
    order = [F.col(rate).desc_nulls_last(), F.col("count").desc(), F.col("title").asc_nulls_last()]
    top = by_title.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked


def top_positive_titles(scored: DataFrame, k: int = 10) -> DataFrame:
    return top_titles(rates_by_title(scored), "pct_pos", k).select("rank", "title", "pct_pos")


def top_negative_titles(scored: DataFrame, k: int = 10) -> DataFrame:
    return top_titles(rates_by_title(scored), "pct_neg", k).select("rank", "title", "pct_neg")


def top_titles_both(scored: DataFrame, k: int = 10) -> DataFrame:
    """Both top-k lists from one title aggregation: (list, rank, title, rate, count)."""
    by_title = rates_by_title(scored)
    pos = top_titles(by_title, "pct_pos", k).select(
        F.lit("positive").alias("list"), "rank", "title", F.col("pct_pos").alias("rate"), "count")
    neg = top_titles(by_title, "pct_neg", k).select(
        F.lit("negative").alias("list"), "rank", "title", F.col("pct_neg").alias("rate"), "count")
    return pos.unionByName(neg)


def exclude_dates(df: DataFrame, col: str, dates: list[str] = BAD_DAYS) -> DataFrame:
    """Remove listed days from a daily series; NULL dates stay."""
    listed = F.col(col).isin(*[F.lit(d).cast("date") for d in dates])
    return df.where(F.coalesce(~listed, F.lit(True)))


def exclude_regions(df: DataFrame, col: str = "state",
                    regions: tuple[str, ...] = ("District of Columbia", "Puerto Rico")) -> DataFrame:
    """Remove listed regions from a regional table; NULL regions stay."""
    listed = F.col(col).isin(*regions)
    return df.where(F.coalesce(~listed, F.lit(True)))


def daily_net_sentiment(scored: DataFrame, bad_days: list[str] = BAD_DAYS) -> DataFrame:
    """Daily rates with row count and net = pos - neg, bad days removed."""
    daily = exclude_dates(rates_by_day(scored, with_count=True), "date_created", bad_days)
    return daily.withColumn("net", keys.net()).orderBy("date_created")


def chart_daily_series(scored: DataFrame, bad_days: list[str] = BAD_DAYS) -> DataFrame:
    """The plotted daily series: rates per UTC day without the bad days."""
    return exclude_dates(rates_by_day(scored), "date_created", bad_days).orderBy("date_created")


def state_map_rates(scored: DataFrame, regions: DataFrame) -> DataFrame:
    """Every state on the map with its rates, net rate and the three colour-scaled values.

    States with no rows keep NULL rates rather than failing the lookup.
    """
    states = regions.where(F.col("kind") == "state").select(F.col("name").alias("state"))
    rates = rates_by_region(scored, regions.where(F.col("kind") == "state"))
    joined = states.join(rates, "state", "left")
    return joined.select(
        "state", "pos", "neg", keys.net().alias("net"),
        keys.rescale("pos", *POS_RANGE).alias("pos_scaled"),
        keys.rescale("neg", *NEG_RANGE).alias("neg_scaled"),
        keys.rescale(keys.net(), *NET_RANGE).alias("net_scaled"),
    )


def daily_comment_volume(comments: DataFrame, corpus: DataFrame) -> DataFrame:
    """Raw rows, distinct ids and corpus rows per UTC day of creation, with the replay share."""
    raw = comments.groupBy(keys.utc_date("created_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("id").alias("distinct_ids"))
    kept = corpus.groupBy(keys.utc_date("created_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("corpus_rows"))
    out = raw.join(kept, "day", "left").select(
        "day", "raw_rows", "distinct_ids",
        F.coalesce(F.col("corpus_rows"), F.lit(0)).cast("long").alias("corpus_rows"),
        (F.lit(1.0) - F.col("distinct_ids") / F.col("raw_rows")).alias("replay_share"))
    return out.orderBy("day")
