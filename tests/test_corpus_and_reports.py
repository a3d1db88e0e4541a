"""Queries against SQL statements of the same results, and report goldens on small made-up rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from threadsense.operators import comments as cm
from threadsense.operators import flags, rates
from threadsense.plans import corpus_queries as cq
from threadsense.plans import feed_queries as fq
from threadsense.plans import stream_queries as sq
from threadsense.plans import study
from threadsense.plans import training as tr

from .conftest import canon, duck

CASES = [
    (cq.latest_comments, cq.LATEST_COMMENTS_SQL),
    (cq.comment_post_corpus, cq.COMMENT_POST_CORPUS_SQL),
    (cq.labelled_comments, cq.LABELLED_COMMENTS_SQL),
    (cq.head_targets, cq.HEAD_TARGETS_SQL),
    (cq.daily_comment_volume, cq.DAILY_COMMENT_VOLUME_SQL),
    (cq.strip_links, cq.STRIP_LINKS_SQL),
    (cq.sanitize_bodies, cq.SANITIZE_BODIES_SQL),
    (cq.term_bags, cq.TERM_BAGS_SQL),
    (tr.labelled_term_bags, tr.LABELLED_TERM_BAGS_SQL),
    (tr.fit_vocabulary, tr.FIT_VOCABULARY_SQL),
    (tr.corpus_term_frequencies, tr.CORPUS_TERM_FREQUENCIES_SQL),
    (tr.vectorize_corpus, tr.VECTORIZE_CORPUS_SQL),
    (tr.keyed_corpus_sample, tr.KEYED_CORPUS_SAMPLE_SQL),
    (tr.keyed_label_split, tr.KEYED_LABEL_SPLIT_SQL),
    (fq.parse_comment_feed, fq.PARSE_COMMENT_FEED_SQL),
    (fq.feed_reject_reasons, fq.FEED_REJECT_REASONS_SQL),
    (fq.merge_comment_feed, fq.MERGE_COMMENT_FEED_SQL),
    (sq.stream_merge_feed, fq.MERGE_COMMENT_FEED_SQL),
    (sq.stream_hourly_arrivals, sq.STREAM_HOURLY_ARRIVALS_SQL),
    (study.ingest_snapshots, study.INGEST_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    got = canon(query(spark, data_dir).collect())
    want = canon(duck(data_dir).sql(sql).fetchall())
    assert got == want


def test_text_filters(spark):
    # Bodies made up for the test.
    bodies = ["great idea /s", "http://site.org", "&gt; quoted", None, "great idea /S", "> quoted", "a &gt; b"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    kept = [r["body"] for r in df.where(cm.usable_body("body")).collect()]
    assert sorted(kept) == sorted(["great idea /S", "> quoted", "a &gt; b"])


def test_only_what_is_read_of_a_comment_is_shuffled(spark):
    # Made-up comments: an unusable latest version, a repeated row, null values and a comment without its post.
    rows = [("a", "t3_p", "old text", 1, 10, 5, "Ohio"), ("a", "t3_p", "new text /s", 1, 20, 5, "Ohio"), ("b", "t3_p", "kept", 2, 10, 6, None),
            ("b", "t3_p", "kept", 2, 10, 6, None), ("c", "t3_p", None, 3, 10, 7, "Iowa"), ("d", None, "lost", 4, 10, 8, "Iowa"),
            ("e", "t3_p", "&gt; old", None, 10, None, None), ("e", "t3_p", "", None, 20, None, None), ("f", "t3_none", "lost", 5, 10, 9, "Utah")]
    comments = spark.createDataFrame(rows, "id string, link_id string, body string, created_utc long, retrieved_on long, score long, author_flair_text string")
    posts = spark.createDataFrame([("p", "title", 3)], "id string, title string, score long")
    whole = cm.corpus_from_snapshots(comments, posts)
    assert whole.columns == cm.CORPUS_COLUMNS
    assert sorted(map(tuple, whole.collect())) == [("b", "t3_p", "kept", 2, "title", None, 3, 6), ("e", "t3_p", "", None, "title", None, 3, None)]
    bodies = cm.corpus_from_snapshots(comments, posts, columns=["body"])
    assert sorted(map(tuple, bodies.collect())) == [("",), ("kept",)]
    merged = next(line for line in bodies._jdf.queryExecution().optimizedPlan().toString().splitlines() if "max_by" in line)
    assert "body#" in merged and not any(f"{c}#" in merged for c in ("created_utc", "score", "author_flair_text"))


def test_post_key_join_and_orphans(spark):
    # Made-up comments and posts.
    comments = spark.createDataFrame(
        [("c1", "t3_p1", "ok"), ("c2", "t3_t3_p1", "ok"), ("c3", "t3_zz", "ok"), ("c4", None, "ok")],
        "id string, link_id string, body string").withColumn("score", F.lit(1).cast("long"))
    posts = spark.createDataFrame([("p1", "T", 5)], "id string, title string, score long")
    got = sorted(r["id"] for r in cm.attach_posts(comments, posts).collect())
    assert got == ["c1", "c2"]


@pytest.fixture
def scored(spark):
    # Made-up scored rows whose flags and reports were worked out by hand; c2 sits exactly on both thresholds.
    rows = [
        ("c1", 1546128000, "A", "Texas", 10, 1, 0.9, 0.1),
        ("c2", 1546214399, "A", "Texas", 10, 1, 0.2, 0.25),
        ("c3", 1546214400, "B", "District of Columbia", 10, -2, 0.21, 0.26),
        ("c4", 1546300800, "B", "texas", 5, 1, 0.5, 0.9),
        ("c5", 1546300801, "C", None, 7, 0, 0.3, 0.0),
        ("c6", 1546732800, "D", "Ohio", 7, 0, 0.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "comment_id string, created_utc long, title string, author_flair_text string, "
                                     "submission_score long, comments_score long, p_pos double, p_neg double")
    return flags.threshold_flags(df)


@pytest.fixture
def regions(spark):
    return spark.createDataFrame([("Texas", "TX", "state"), ("Ohio", "OH", "state"), ("Alaska", "AK", "state"),
                                  ("District of Columbia", "DC", "district"), ("Puerto Rico", "PR", "territory")],
                                 "name string, code string, kind string")


def as_map(df, key, *vals):
    return {r[key]: tuple(round(r[v], 6) if isinstance(r[v], float) else r[v] for v in vals) for r in df.collect()}


def test_flags(scored):
    got = {r["comment_id"]: (r["is_pos"], r["is_neg"]) for r in scored.collect()}
    assert got == {"c1": (1, 0), "c2": (0, 0), "c3": (1, 1), "c4": (1, 1), "c5": (1, 0), "c6": (0, 1)}


def test_report_goldens(scored, regions):
    third = round(1 / 3, 6)
    assert as_map(rates.rates_overall(scored).withColumn("k", F.lit(1)), "k", "pos", "neg") == {1: (round(2 / 3, 6), 0.5)}
    d = datetime.date
    assert as_map(rates.rates_by_day(scored), "date_created", "pos", "neg") == {
        d(2018, 12, 30): (0.5, 0.0), d(2018, 12, 31): (1.0, 1.0), d(2019, 1, 1): (1.0, 0.5), d(2019, 1, 6): (0.0, 1.0)}
    assert as_map(rates.rates_by_weekday(scored), "weekday", "pos", "neg") == {
        1: (third, third), 2: (1.0, 1.0), 3: (1.0, 0.5)}
    assert as_map(rates.rates_by_region(scored, regions), "state", "pos", "neg") == {
        "District of Columbia": (1.0, 1.0), "Ohio": (0.0, 1.0), "Texas": (0.5, 0.0)}
    assert as_map(rates.rates_by_comment_score(scored), "comments_score", "pos", "neg") == {
        -2: (1.0, 1.0), 0: (0.5, 0.5), 1: (round(2 / 3, 6), third)}
    assert as_map(rates.rates_by_post_score(scored), "submission_score", "pos", "neg") == {
        5: (1.0, 1.0), 7: (0.5, 0.5), 10: (round(2 / 3, 6), third)}
    assert [(r["rank"], r["title"], r["pct_pos"]) for r in rates.top_positive_titles(scored).collect()] == [
        (1, "B", 1.0), (2, "C", 1.0), (3, "A", 0.5), (4, "D", 0.0)]
    assert [(r["rank"], r["title"], r["pct_neg"]) for r in rates.top_negative_titles(scored).collect()] == [
        (1, "B", 1.0), (2, "D", 1.0), (3, "A", 0.0), (4, "C", 0.0)]


def test_state_map_rates(scored, regions):
    got = as_map(rates.state_map_rates(scored, regions), "state", "pos", "neg", "net", "net_scaled")
    assert got["Ohio"] == (0.0, 1.0, -1.0, -1.0)
    assert got["Texas"] == (0.5, 0.0, 0.5, 4.0)
    assert got["Alaska"] == (None, None, None, None)
    assert "District of Columbia" not in got and "Puerto Rico" not in got


def test_bad_day_removed_and_weighted_mean(scored):
    series = rates.chart_daily_series(scored).collect()
    assert datetime.date(2018, 12, 31) not in [r["date_created"] for r in series]
    daily = rates.rates_by_day(scored, with_count=True).collect()
    weighted = sum(r["n"] * r["pos"] for r in daily) / sum(r["n"] for r in daily)
    assert abs(weighted - rates.rates_overall(scored).first()["pos"]) < 1e-12


def test_time_zone_days(spark, scored):
    # 2018-12-31 03:00 UTC is still 2018-12-30 in New York.
    df = spark.createDataFrame([(1546225200, 1, 0)], "created_utc long, is_pos int, is_neg int")
    got = rates.rates_by_day(df, tz="America/New_York", with_count=True, date_col="d").first()["d"]
    assert got == datetime.date(2018, 12, 30)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert rates.rates_by_day(df).first()["date_created"] == datetime.date(2018, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_named_filters_and_exclusions(spark):
    # Bodies made up for the test.
    df = spark.createDataFrame([("a /s",), ("&gt; q",), ("fine",), (None,)], "body string")
    assert [r["body"] for r in cm.drop_sarcasm(df).collect()] == ["&gt; q", "fine"]
    assert [r["body"] for r in cm.drop_quotes(df).collect()] == ["a /s", "fine"]
    regions_df = spark.createDataFrame([("Ohio",), ("Puerto Rico",), ("District of Columbia",), (None,)], "state string")
    assert [r["state"] for r in rates.exclude_regions(regions_df).collect()] == ["Ohio", None]


def test_split_rows_keyed_weights(spark):
    from threadsense.operators import sampling
    df = spark.range(3000).select(F.col("id").cast("string").alias("k"))
    parts = sampling.split_rows(df, (0.6, 0.2, 0.2), seed=9, key="k")
    sets = [{r["k"] for r in p.collect()} for p in parts]
    assert sum(len(x) for x in sets) == 3000 and len(set().union(*sets)) == 3000
    assert 1650 < len(sets[0]) < 1950


def test_thread_and_normalized_region_rates(spark):
    # made-up scored comments
    rows = [("t3_a", "T", " Ohio", 1, 0), ("t3_t3_a", "T", "OHIO", 0, 0), ("t3_b", "T", "Ohio", 1, 1), ("t3_b", "T", "oh", 0, 1),
            ("t3_c", None, "Guam", 1, 1), ("t3_c", None, None, 0, 0), ("t3_c", None, "Texas / Ohio", 0, 0)]
    scored = spark.createDataFrame(rows, "link_id string, title string, author_flair_text string, is_pos int, is_neg int")
    regions = spark.createDataFrame([("Ohio", "OH", "state"), ("Guam", "GU", "territory")], "name string, code string, kind string")
    assert [tuple(r) for r in rates.rates_by_normalized_region(scored, regions).collect()] == [("Ohio", 4, 1, 0.5, 0.5)]
    assert {r.thread_id: (r.title, r.comments, r.pos, r.neg) for r in rates.thread_sentiment(scored).collect()} == {
        "a": ("T", 2, 0.5, 0.0), "b": ("T", 2, 0.5, 1.0), "c": (None, 3, 1 / 3, 1 / 3)}
