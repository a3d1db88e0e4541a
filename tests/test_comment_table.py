"""The kept comment table: what feed files do to it, repeats, and stops. All comments and feed lines are made up."""

import datetime
import json

import pytest

from threadsense.operators import comments as cm
from threadsense.plans import comment_table as ct
from threadsense.plans import feed_queries as fq
from threadsense.sources import tables
from threadsense.streaming import feed as streams

from .conftest import canon

NOW = datetime.datetime(2019, 1, 2)


def line(comment, retrieved, body="text"):
    return json.dumps({"id": comment, "created_utc": 5, "retrieved_on": retrieved, "body": body, "link_id": "t3_p"})


FEED = [
    (1, "b", line("new", 10, "first")), (2, "b", line("new", 10, "second")), (3, "b", line("old", 7, "tie beats the snapshot")), (4, "b", "{"),
    (5, "c", line("new", 9, "too old")), (6, "c", line("kept", 1, "too old")), (7, "a", line("old", 8, "newest")), (8, "c", line("new", 11, "third")),
    (9, "d", "junk")]


@pytest.fixture
def snapshot(spark):
    row = {f.name: None for f in tables.COMMENT_SCHEMA} | {"created_utc": 5, "link_id": "t3_p"}
    return spark.createDataFrame([row | {"id": i, "retrieved_on": r, "body": b} for i, r, b in
                                  [("old", 6, "x"), ("old", 7, "y"), ("kept", 7, "z")]], tables.COMMENT_SCHEMA)


def lines(spark, feed):
    return spark.createDataFrame([(o, NOW, f, text) for o, f, text in feed], tables.FEED_SCHEMA)


def test_log_repeats_and_table(spark, snapshot, scratch):
    table = ct.CommentTable(spark, scratch, snapshot)
    log = [tuple(r) for r in table.apply(ct.parsed_feed(lines(spark, FEED))).orderBy("source_file").collect()]
    assert log == [("a", 1, 1, 0, 1, 0, 2), ("b", 4, 3, 1, 0, 1, 3), ("c", 3, 3, 0, 1, 1, 3), ("d", 1, 0, 0, 0, 0, 3)]
    rows = {r.id: (r.body, r.origin, r.feed_offset) for r in table.rows().collect()}
    assert rows == {"old": ("newest", "feed", 7), "kept": ("z", "snapshot", -1), "new": ("third", "feed", 8)}
    again = ct.CommentTable(spark, scratch)  # a later run finds the table in its folder
    assert {(r.inserted, r.replaced, r.table_rows) for r in again.apply(ct.parsed_feed(lines(spark, FEED))).collect()} == {(0, 0, 3)}
    again.compact()
    assert {r.id: (r.body, r.origin, r.feed_offset) for r in again.rows().collect()} == rows
    assert sorted((r.feed_offset, r.reason) for r in again.quarantine().collect()) == [(4, "not_json"), (9, "not_json")]


def test_a_stopped_run_leaves_the_table_readable(spark, snapshot, scratch, monkeypatch):
    table = ct.CommentTable(spark, scratch, snapshot)
    before = canon(table.rows().collect())
    parsed, write = ct.parsed_feed(lines(spark, FEED)), ct.stage.stored

    def stop(df, name):
        raise RuntimeError("stopped")

    monkeypatch.setattr(ct.stage, "stored", stop)
    with pytest.raises(RuntimeError):
        table.apply(parsed)
    assert canon(ct.CommentTable(spark, scratch).rows().collect()) == before
    monkeypatch.setattr(ct.stage, "stored", write)
    assert sum(r.inserted + r.replaced for r in table.apply(parsed).collect()) == 3


def test_stream_upserts_each_batch(spark, snapshot, scratch):
    source = f"{scratch}/feed"
    table = ct.CommentTable(spark, f"{scratch}/table", snapshot)
    for part in (FEED[:5], FEED[5:]):
        lines(spark, part).coalesce(1).write.mode("append").parquet(source)
        streams.merge_stream(spark, source, scratch, table)
    whole = ct.CommentTable(spark, f"{scratch}/whole", snapshot)
    whole.apply(ct.parsed_feed(lines(spark, FEED)))
    assert canon(table.rows().collect()) == canon(whole.rows().collect())


def test_files_end_in_the_merged_table(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    log = fq.apply_feed_files(spark, data_dir, scratch).collect()
    merged = fq.merge_comment_feed(spark, data_dir)
    assert canon(ct.CommentTable(spark, scratch).rows(cm.MERGED_COLUMNS).collect()) == canon(merged.collect())
    assert log[-1].table_rows == merged.count() and [r.source_file for r in log] == sorted(r.source_file for r in log)
