"""Reply depth, removals, authors, rising terms, bad days, label agreement, thresholds and margins.

All rows are made up for the tests; results are worked out by hand or by a plain version.
"""

import datetime
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from threadsense.operators import comments as cm
from threadsense.operators import discussions, rates, trends
from threadsense.operators import model as ml

DAY = 86400
MONDAY = 17896 * DAY  # 2018-12-31


def test_reply_depths(spark):
    parents = {"a": "t3_p", "b": "t1_a", "c": "t1_b", "loop": "t1_pool", "pool": "t1_loop", "into": "t1_loop", "self": "t1_self",
               "orphan": "t1_gone", "below": "t1_orphan", "none": None, "odd": "xx_a", "under": "t1_none"}
    parents |= {f"r{k}": f"t1_r{k - 1}" if k else "t3_q" for k in range(700)}
    got = dict(map(tuple, discussions.reply_depths(spark.createDataFrame(list(parents.items()), "id string, parent_id string")).collect()))
    assert got == {"a": 0, "b": 1, "c": 2} | {f"r{k}": k for k in range(700)}
    scored = spark.createDataFrame([("a", 1, 0), ("b", 1, 1), ("r1", 0, 1), ("self", 0, 0)], "comment_id string, is_pos int, is_neg int")
    depths = spark.createDataFrame(list(got.items()), "id string, depth int")
    assert [tuple(r) for r in discussions.rates_by_depth(scored, depths).collect()] == [(None, 1, 0, 0), (0, 1, 1, 0), (1, 2, .5, 1)]


def test_removal_bias(spark):
    columns = "id string, link_id string, author string, body string, created_utc long, retrieved_on long, score long, author_flair_text string, forum string"
    row = lambda i, at, body, link="t3_p": (i, link, "x", body, 0, at, 1, None, "f")
    snapshot = spark.createDataFrame([
        row("gone", 1, "long enough"), row("gone", 3, "[removed]"), row("gone", 2, "newer"), row("stays", 1, "text"), row("stays", 1, "text"),
        row("silent", 1, "[deleted]"), row("sarcastic", 1, "sure /s"), row("lost", 1, "text", "t3_unknown"), row("null", 2, None), row("null", 1, "before")], columns)
    feed = spark.createDataFrame([(*row("stays", 1, "[deleted]"), 7), (*row("gone", 2, "from the feed"), 8)], columns + ", feed_offset long")
    versions = cm.all_versions(snapshot, feed).withColumn("is_pos", (F.length("body") > 6).cast("int")).withColumn("is_neg", F.lit(1))
    got = {tuple(r) for r in discussions.removal_bias(versions, spark.createDataFrame([("p",)], "id string")).collect()}
    assert got == {("removed", 1, 1.0, 1.0), ("deleted", 1, 0.0, 1.0), ("kept", 1, 0.0, 1.0)}


def test_author_consistency(spark):
    rows = [("a", 0, 1, 1), ("a", 5, 0, 0), ("b", 0, 1, 0), ("b", 9, 0, 1), ("c", 0, 1, 0), ("c", DAY, 0, 1), ("[deleted]", 0, 1, 1), ("d", 3, 0, 0)]
    df = spark.createDataFrame(rows, "author string, created_utc long, is_pos int, is_neg int")
    assert [tuple(r) for r in discussions.author_consistency(df).collect()] == [
        (datetime.date(1970, 1, 1), 4, .5, .25, .25), (datetime.date(1970, 1, 2), 1, 0, 0, 0)]


def test_rising_terms(spark):
    # The third week is missing, so the fourth has no week to compare with.
    rows = [(MONDAY - 1, "old news"), (MONDAY - 5, "same"), (MONDAY, "same same"), (MONDAY + 6 * DAY, "fresh word"), (MONDAY + DAY, "fresh"),
            (MONDAY + 21 * DAY, "later"), (MONDAY + 28 * DAY, "later"), (MONDAY + 28 * DAY, "")]
    got = trends.weekly_rising_terms(spark.createDataFrame(rows, "created_utc long, body string"), k=3).collect()

    def growth(c, n, c0, n0):
        q = (c + c0) / (n + n0)
        return (c / n - c0 / n0) / math.sqrt(q * (1 - q) * (1 / n + 1 / n0))

    first, last = datetime.date(2018, 12, 31), datetime.date(2019, 1, 28)
    expected = [(first, 1, "fresh", 2, 2 / 3, growth(2, 3, 0, 2)), (first, 2, "fresh_word", 1, 1 / 3, growth(1, 3, 0, 2)),
                (first, 3, "same_same", 1, 1 / 3, growth(1, 3, 0, 2)), (last, 1, "later", 1, .5, growth(1, 2, 1, 1))]
    assert [tuple(r)[:5] for r in got] == [e[:5] for e in expected]
    assert [r.growth for r in got] == pytest.approx([e[5] for e in expected])


def test_bad_days(spark):
    rows = []
    for day in range(40):
        copies, size = (2 if day == 20 else 1), (10 if day == 11 else 0 if day == 30 else 60 + day % 7)
        rows += [(f"{day}-{k}", day * DAY) for k in range(size) for _ in range(copies)]
    rows += [("tail", -500 * DAY)]
    days = trends.find_bad_days(spark.createDataFrame(rows, "id string, created_utc long")).collect()
    start = datetime.date(1970, 1, 1)
    assert [r.day for r in days] == [start + datetime.timedelta(days=k) for k in range(40)]
    assert [(r.day - start).days for r in days if r.lost] == [11, 30]
    assert [(r.day - start).days for r in days if r.replayed] == [20]
    assert (days[30].raw_rows, days[30].replay_share, days[20].replay_share, days[20].usual_comments) == (0, None, .5, 66)


def test_label_agreement_equals_all_pairs(spark):
    pick = random.Random(8)
    rows = [(f"c{pick.randint(0, 25)}", *pick.choices([-1, 0, 1, None, 5], k=2), None) for _ in range(90)]
    got = {r.target: tuple(r)[1:] for r in cm.label_agreement(spark.createDataFrame(rows, "input_id string, labeldem int, labelgop int, labeldjt int")).collect()}
    for place, target in ((1, "labeldem"), (2, "labelgop")):
        groups = defaultdict(list)
        for r in rows:
            if r[place] in (-1, 0, 1):
                groups[r[0]].append(r[place])
        groups = [g for g in groups.values() if len(g) > 1]
        labels = [v for g in groups for v in g]
        agreement = sum((a == b) / (len(g) - 1) for g in groups for a, b in itertools.permutations(g, 2)) / len(labels)
        apart = sum(a != b for a, b in itertools.permutations(labels, 2)) / (len(labels) * (len(labels) - 1))
        assert got[target] == pytest.approx((len(groups), len(labels), agreement, 1 - (1 - agreement) / apart))
    assert got["labeldjt"] == (0, 0, None, None)


def test_threshold_table_equals_brute_force(spark):
    pick = random.Random(9)
    rows = [(pick.choice([.05, .1, .35, .95, pick.random()]), pick.randint(0, 1)) for _ in range(300)]
    for r in ml.threshold_table(spark.createDataFrame(rows, "p double, y int"), "p", "y").collect():
        over = [y for p, y in rows if p > r.cut_pct / 100]
        assert (r.rows, r.positives, r.flagged, r.hits) == (300, sum(y for _, y in rows), len(over), sum(over))
        assert r.precision == (sum(over) / len(over) if over else None)
    empty = ml.threshold_table(spark.createDataFrame([], "p double, y int"), "p", "y").collect()
    assert len(empty) == 19 and {tuple(r)[1:] for r in empty} == {(0, 0, 0, 0, None, None)}


def test_margins_cover_the_whole(spark):
    """Of many samples, about 95 % of the intervals hold the rate of all rows."""
    pick, regions = random.Random(10), spark.createDataFrame([("Ohio", "OH", "state")], "name string, code string, kind string")
    whole = [(pick.random() < .3, pick.random() < .8) for _ in range(4000)]
    rows = [(day * DAY, "Ohio" if k % 2 else None, int(p), int(q)) for day in range(150) for k, (p, q) in enumerate(pick.sample(whole, 200))]
    got = rates.rate_margins(spark.createDataFrame(rows, "created_utc long, author_flair_text string, is_pos int, is_neg int"), regions).collect()
    truth = {"pos": sum(p for p, _ in whole) / 4000, "neg": sum(q for _, q in whole) / 4000}
    truth["net"] = truth["pos"] - truth["neg"]
    assert Counter(r.report for r in got) == {"overall": 3, "day": 450, "weekday": 21, "state": 3}
    for measure, rate in truth.items():
        days = [r for r in got if r.report == "day" and r.measure == measure]
        assert all(r.low <= r.rate <= r.high and r.n == 200 for r in days)
        assert .9 < sum(r.low <= rate <= r.high for r in days) / len(days) <= 1


def test_weekly_counts_are_shuffled_once_to_compare_weeks(spark):
    rows = [(day * 86400, "same words here") for day in (4, 11, 25)]  # Mondays; the third one's preceding week is empty
    found = trends.weekly_rising_terms(spark.createDataFrame(rows, "created_utc long, body string"))
    assert "Union" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(str(r["week_start"]), r["comments"], r["growth"]) for r in found.collect()} == {("1970-01-12", 1, 0.0)}


def test_comments_of_a_week_are_counted_together(spark):
    rows = [(MONDAY - 1, "old"), (MONDAY, "new word"), (MONDAY, "new word"), (MONDAY + 1, None), (None, "undated")]
    found = trends.weekly_rising_terms(spark.createDataFrame(rows, "created_utc long, body string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Generate explode.*RepartitionByExpression \[created_utc", plan, re.DOTALL)
    assert [(str(r.week_start), r.rank, r.term, r.comments) for r in found.collect()] == [
        ("2018-12-31", 1, "new", 2), ("2018-12-31", 2, "new_word", 2), ("2018-12-31", 3, "word", 2)]
