"""Report files, ingest stages and time-zone days."""

import bz2
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from threadsense.operators import rates
from threadsense.plans import study
from threadsense.sources import stage
from threadsense.sources.tables import read_comments



@pytest.fixture
def daily(spark):
    # Made-up scored rows across three UTC days.
    rows = [(1546128000, 1, 0), (1546214399, 0, 0), (1546214400, 1, 1), (1546300800, 1, 1)]
    return spark.createDataFrame(rows, "created_utc long, is_pos int, is_neg int")


def test_zone_utc_equals_utc_days(daily):
    a = {r["date_created"]: (r["pos"], r["neg"]) for r in rates.rates_by_day(daily).collect()}
    b = {r["d"]: (r["pos"], r["neg"]) for r in rates.rates_by_day(daily, tz="UTC", with_count=True, date_col="d").collect()}
    assert a == b


def test_ingest_reuses_complete_stages(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    first = study.ingest(spark, data_dir, scratch)
    assert not any(reused for _, reused in first.values())
    again = study.ingest(spark, data_dir, scratch)
    assert all(reused for _, reused in again.values())
    stored = study.stored_comments(again["forum_comments"][0])
    rejected = study.rejected_comments(again["forum_comments"][0])
    raw = read_comments(spark, data_dir)
    assert stored.count() + rejected.count() == raw.count()
    assert rejected.where(F.col("reject_reason").isNull()).count() == 0
    assert stored.where(F.col("link_id").isNull() | F.col("body").isNull()).count() == 0


def test_study_reads_the_latest_version_of_every_comment(spark, data_root, scratch):
    from threadsense.plans import study, training
    data_dir = f"{data_root}/sf0.01"
    study.run_study(spark, data_dir, scratch, stop_after="labelled_terms")
    stored = spark.read.parquet(f"{scratch}/labelled_terms/*/*")
    alone = training.labelled_term_bags(spark, data_dir)
    assert sorted(r.input_id for r in stored.collect()) == sorted(r.input_id for r in alone.collect())


def test_empty_stage_reads_back(spark, scratch):
    from threadsense.sources import stage
    empty = spark.createDataFrame([], "id long, status string")
    for _ in range(2):
        df, _ = stage.materialize(spark, f"{scratch}/empty", lambda: empty, partition_by=["status"])
        assert df.count() == 0 and df.columns == ["id", "status"]


def test_changed_labels_rebuild_only_what_reads_them(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    labels = spark.read.parquet(f"{data_dir}/comment_labels.parquet")
    labels.unionAll(labels).write.parquet(f"{scratch}/labels")
    work = f"{scratch}/work"
    first = {r.stage: r for r in study.sentiment_study(spark, data_dir, work).collect()}
    assert {r.action for r in first.values()} == {"built"}
    again = study.sentiment_study(spark, data_dir, work).collect()
    assert {r.action for r in again} == {"reused"} and {r.stage: r.rows for r in again} == {k: r.rows for k, r in first.items()}
    changed = {r.stage: r for r in study.sentiment_study(spark, data_dir, work, {"comment_labels": f"{scratch}/labels"}).collect()}
    assert {k for k, r in changed.items() if r.action == "built"} == {"labels", "labelled_terms", "model", "scored", "reports"}
    assert all(changed[k].rows == 2 * first[k].rows for k in ("labels", "labelled_terms"))


def test_raw_deliveries_keep_values_and_set_broken_lines_aside(spark, scratch):
    # Made-up deliveries: awkward texts, a cut-off JSON line and a label that is no number.
    with bz2.open(f"{scratch}/comments.json.bz2", "wt") as out:
        rows = [{"id": "a", "link_id": "t3_x", "body": ' two\nlines, "quoted" \u00e9 '}, {"id": "b", "link_id": "t3_x", "body": ""}, {"id": "c", "body": "no link"}]
        out.write("\n".join(map(json.dumps, rows)) + '\n{"id": "d", "bo')
    with open(f"{scratch}/posts.json", "w") as out:
        out.write('{"id": "x", "title": null}\n')
    with open(f"{scratch}/labels.csv", "w") as out:
        out.write('input_id,labeldem,labelgop,labeldjt\n"a ",1,,-1\n"",0,0,0\nb,many,0,0\n"two\nlines ""x""",0,0,0\n')
    sources = {"forum_comments": f"{scratch}/comments.json.bz2", "forum_posts": f"{scratch}/posts.json", "comment_labels": f"{scratch}/labels.csv"}
    staged = study.ingest(spark, "", f"{scratch}/work", sources)
    comments, labels = staged["forum_comments"][0], staged["comment_labels"][0]
    assert {(r.id, r.body) for r in study.stored_comments(comments).collect()} == {("a", ' two\nlines, "quoted" \u00e9 '), ("b", "")}
    assert {(r.reject_reason, r.unreadable_line) for r in study.rejected_comments(comments).collect()} == {
        ("null_link_id", None), ("unreadable", '{"id": "d", "bo')}
    assert {r.input_id for r in labels.where("status = 'stored'").collect()} == {"a ", "", 'two\nlines "x"'}
    report = {(r.table_name, r.column_name): (r.rows_stored, r.nulls, r.characters)
              for r in study.ingest_deliveries(spark, sources, f"{scratch}/work").collect()}
    assert report["forum_comments", "body"] == (2, 0, len(rows[0]["body"])) and report["comment_labels", "labelgop"] == (3, 1, None)
    assert report["forum_posts", "title"] == (1, 1, 0)
