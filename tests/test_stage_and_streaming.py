"""Versioned stages and the streaming jobs (including a stop and restart)."""

import datetime
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from threadsense.operators import comments as cm
from threadsense.operators import flags
from threadsense.sources import feed, stage, tables
from threadsense.streaming import feed as streams

from .conftest import canon


def test_materialize_reuses_and_skips_incomplete(spark, scratch):
    path = f"{scratch}/stage"
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)
    first, reused = stage.materialize(spark, path, build)
    assert not reused and first.count() == 5
    # A folder without a success marker, as a stopped write would leave, is ignored.
    os.makedirs(f"{path}/v-9999999999999-deadbeef")
    again, reused = stage.materialize(spark, path, build)
    assert reused and again.count() == 5 and len(calls) == 1


def _split_feed(data_dir, target, parts):
    table = pq.read_table(f"{data_dir}/comment_feed.parquet")
    os.makedirs(target, exist_ok=True)
    size = (table.num_rows + parts - 1) // parts
    names = []
    for i in range(parts):
        name = f"{target}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def test_stream_parse_survives_restart(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    src = f"{scratch}/feed"
    names = _split_feed(data_dir, f"{scratch}/all", 4)
    os.makedirs(src)
    for n in names[:2]:
        os.link(n, f"{src}/{os.path.basename(n)}")
    out = f"{scratch}/out"
    streams.parse_stream(spark, src, out, max_files_per_trigger=1)
    for n in names[2:]:
        os.link(n, f"{src}/{os.path.basename(n)}")
    streams.parse_stream(spark, src, out, max_files_per_trigger=1)
    got = streams.parsed_records(spark, out)
    want = feed.valid_records(feed.parse_feed(tables.read_feed(spark, data_dir)))
    assert got.count() == want.count()
    assert canon(got.collect()) == canon(want.collect())
    merged = streams.compact(spark, tables.read_comments(spark, data_dir), out)
    batch = cm.merge_latest(tables.read_comments(spark, data_dir), want)
    assert canon(merged.collect()) == canon(batch.collect())


def _standin(records):
    length = F.length("body")
    return flags.threshold_flags(records.withColumn("p_pos", (length % 50) / 100)
                                        .withColumn("p_neg", ((length * 7) % 61) / 100))


def test_stream_daily_rates_and_hourly_match_batch(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    src = f"{scratch}/feed"
    _split_feed(data_dir, src, 3)
    out = f"{scratch}/daily"
    streams.daily_rates_stream(spark, src, out, _standin, max_files_per_trigger=1)
    got = {r["date_created"]: (r["n"], round(r["pos"], 9), round(r["neg"], 9))
           for r in streams.daily_rates(spark, out).collect()}
    records = feed.valid_records(feed.parse_feed(tables.read_feed(spark, data_dir)))
    latest = cm.latest_versions(records, "id", ["retrieved_on", "feed_offset"]).where(cm.usable_body("body"))
    want = {}
    for r in _standin(latest).collect():
        want.setdefault(r["created_utc"] // 86400, []).append((r["is_pos"], r["is_neg"]))
    expect = {datetime.date(1970, 1, 1) + datetime.timedelta(days=k):
              (len(v), round(sum(p for p, _ in v) / len(v), 9), round(sum(q for _, q in v) / len(v), 9))
              for k, v in want.items()}
    assert got == expect

    hourly = f"{scratch}/hourly"
    streams.hourly_arrivals_stream(spark, src, hourly, max_files_per_trigger=1)
    parsed = feed.parse_feed(tables.read_feed(spark, data_dir))
    w = F.window("received_at", "1 hour").start.alias("window_start")
    ok = F.col("reason") == "ok"
    late = ok & (F.col("created_utc") < F.unix_seconds("received_at") - 86400)
    batch = parsed.groupBy(w).agg(F.count(F.lit(1)).alias("lines"), F.sum(ok.cast("int")).cast("long").alias("v"),
                                  F.count_distinct(F.when(ok, F.col("id"))).alias("d"),
                                  F.sum(late.cast("int")).cast("long").alias("l"))
    assert canon(streams.hourly_arrivals(spark, hourly).collect()) == canon(batch.collect())
