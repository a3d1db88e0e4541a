"""Feed parsing against an independent Python reading of the rules, and merge semantics."""

import json
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from threadsense.operators import comments as cm
from threadsense.sources import feed, tables

WHITE = re.compile(r"^[\t-\r\x1c-\x1f\x85\s   -     　]*$")


def python_json_parse(line):
    if line is None or WHITE.match(line):
        return "empty", None
    try:
        obj = json.loads(line)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    if not isinstance(obj.get("id"), str) or obj["id"] == "":
        return "no_id", None

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool)
    if not is_int(obj.get("created_utc")) or not is_int(obj.get("retrieved_on")):
        return "bad_time", None

    def text(k):
        return obj.get(k) if isinstance(obj.get(k), str) else None
    sc = obj.get("score")
    score = sc if is_int(sc) else (int(sc) if isinstance(sc, str) and re.fullmatch(r"-?[0-9]+", sc) else None)
    ed = obj.get("edited")
    edited = int(ed) if isinstance(ed, (int, float)) and not isinstance(ed, bool) else None
    st = obj.get("stickied") if isinstance(obj.get("stickied"), bool) else None
    return "ok", (text("id"), text("link_id"), text("parent_id"), text("author"), text("body"), obj["created_utc"],
                  obj["retrieved_on"], score, text("author_flair_text"), text("forum"), edited, st)


FIELDS = ["id", "link_id", "parent_id", "author", "body", "created_utc", "retrieved_on", "score",
          "author_flair_text", "forum", "edited", "stickied"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_python_json(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = {r["feed_offset"]: python_json_parse(r["line"])
            for r in pq.read_table(f"{data_dir}/comment_feed.parquet").to_pylist()}
    for r in feed.parse_feed(tables.read_feed(spark, data_dir)).collect():
        got = (r["reason"], tuple(r[f] for f in FIELDS) if r["reason"] == "ok" else None)
        assert got == want[r["feed_offset"]], r["line"]


def test_odd_lines(spark):
    # Lines made up for the test.
    lines = ['{"id": "a", "created_utc": 1, "retrieved_on": 2}', '{"id": "a", "created_utc": 1, "retrieved_on": 2} x',
             '[{"id": "a", "created_utc": 1, "retrieved_on": 2}]', '{"id": 5, "created_utc": 1, "retrieved_on": 2}',
             '{"id": "", "created_utc": 1, "retrieved_on": 2}', '{"id": "b", "created_utc": "1", "retrieved_on": 2}',
             '{"id": "b", "created_utc": 1.0, "retrieved_on": 2}', '   ', '{"id": "c", "created_utc": 1, "retrieved_on": 2,'
             ' "score": "None", "edited": 7.9, "stickied": "true", "extra": [1]}']
    df = spark.createDataFrame([(i, ln) for i, ln in enumerate(lines)], "feed_offset long, line string")
    got = {r["feed_offset"]: r for r in feed.parse_feed(df).collect()}
    assert [got[i]["reason"] for i in range(len(lines))] == [
        "ok", "not_json", "not_json", "no_id", "no_id", "bad_time", "bad_time", "empty", "ok"]
    last = got[len(lines) - 1]
    assert (last["score"], last["edited"], last["stickied"]) == (None, 7, None)


def test_merge_tie_breaks_and_idempotence(spark):
    # Made-up snapshot rows and feed records covering each tie-break.
    snap = spark.createDataFrame(
        [("a", "t3_p", "u", "old", 1, 10, 1, None, "f"), ("a", "t3_p", "u", "old", 1, 10, 1, None, "f"),
         ("b", "t3_p", "u", "keep", 1, 50, 1, None, "f"), ("c", "t3_p", "u", "snap", 1, 20, 1, None, "f")],
        "id string, link_id string, author string, body string, created_utc long, retrieved_on long, score long, "
        "author_flair_text string, forum string")
    recs = spark.createDataFrame(
        [(1, "a", "t3_p", "u", "new", 1, 30, 2, None, "f"), (2, "b", "t3_p", "u", "stale", 1, 40, 2, None, "f"),
         (3, "c", "t3_p", "u", "tie1", 1, 20, 2, None, "f"), (4, "c", "t3_p", "u", "tie2", 1, 20, 3, None, "f"),
         (5, "d", "t3_p", "u", "fresh", 1, 5, 1, None, "f")],
        "feed_offset long, id string, link_id string, author string, body string, created_utc long, "
        "retrieved_on long, score long, author_flair_text string, forum string")
    merged = cm.merge_latest(snap, recs)
    got = {r["id"]: (r["body"], r["origin"]) for r in merged.collect()}
    assert got == {"a": ("new", "feed"), "b": ("keep", "snapshot"), "c": ("tie2", "feed"), "d": ("fresh", "feed")}
    again = {r["id"]: (r["body"], r["origin"]) for r in cm.merge_latest(merged, recs).collect()}
    assert again == got


def test_each_line_is_parsed_once(spark):
    # A made-up feed line.
    df = spark.createDataFrame([(1, None, "f", '{"id": "a", "created_utc": 1, "retrieved_on": 2}')],
                               "feed_offset long, received_at timestamp, source_file string, line string")
    parsed = feed.parse_feed(df)
    for part in (feed.valid_records(parsed), feed.rejected_lines(parsed)):
        assert part._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


# Made-up feed objects with every field drawn from the types seen in dirty feeds.
_values = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12),
                    st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=6),
                    st.sampled_from(["None", "-42", "17", "", " 5"]))
_objects = st.fixed_dictionaries({}, optional={k: _values for k in
                                               ["id", "created_utc", "retrieved_on", "score", "edited",
                                                "stickied", "body", "author", "link_id"]})


def _line(draw_obj, junk):
    text = json.dumps(draw_obj)
    return {0: text, 1: text + " x", 2: text[:-1], 3: "  ", 4: json.dumps([draw_obj])}[junk]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(_objects, st.sampled_from([0, 0, 0, 1, 2, 3, 4])), min_size=1, max_size=40))
def test_parse_property(spark, items):
    lines = [_line(obj, junk) for obj, junk in items]
    df = spark.createDataFrame([(i, None, "f", ln) for i, ln in enumerate(lines)],
                               "feed_offset long, received_at timestamp, source_file string, line string")
    for r in feed.parse_feed(df).collect():
        got = (r["reason"], tuple(r[f] for f in FIELDS) if r["reason"] == "ok" else None)
        assert got == python_json_parse(lines[r["feed_offset"]]), lines[r["feed_offset"]]


def test_broken_lists_repeated_keys_and_line_ends(spark):
    # made-up lines: what a split JSON array or a careless writer leaves behind
    good = '{"id":"a","created_utc":1,"retrieved_on":2,"score":"-5"}'
    lines = [good, good + "]", good + "] junk", good + ', {"id":"b"}', '{"id":"a","created_utc":1,"created_utc":3,"retrieved_on":2}',
             '{"id":"a","created_utc":1,"retrieved_on":2,"score":"-5\\n"}', good + ',"__end"], ["x"']
    rows = [(k, None, "f", line) for k, line in enumerate(lines)]
    got = feed.parse_feed(spark.createDataFrame(rows, "feed_offset long, received_at timestamp, source_file string, line string"))
    found = {r.feed_offset: (r.reason, r.created_utc, r.score) for r in got.collect()}
    assert found[0] == ("ok", 1, -5)
    assert [found[k][0] for k in (1, 2, 3, 6)] == ["not_json"] * 4
    assert found[4] == ("ok", 3, None)
    assert found[5] == ("ok", 1, None)
