"""The text cleaner: hand-derived goldens, properties and plan shape."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from threadsense.functions import text as tx
from threadsense.operators import text as text_ops

# [input, parsed_text, unigrams, bigrams, trigrams]; inputs are made up for the test.
GOLDENS = [
    ["Hello, World! This is fine.", "hello , world ! this is fine .", "hello world this is fine", "this_is is_fine", "this_is_fine"],
    ["a\tb\n\nc", "a b c", "a b c", "a_b b_c", "a_b_c"],
    ["a b\u001cc", "a b c", "a b c", "a_b b_c", "a_b_c"],
    ["Don't re-elect 45", "dont reelect", "dont reelect", "dont_reelect", ""],
    ["see [this link](https://x.com/a) now", "see this link now", "see this link now", "see_this this_link link_now", "see_this_link this_link_now"],
    ["[a](http://x/b_(c)) d", "a d", "a d", "a_d", ""],
    ["go http://x.com now", "go now", "go now", "go_now", ""],
    ["go http://x.com", "go http : x . com", "go http x com", "go_http", ""],
    ["HTTP://X.com now", "http : x . com now", "http x com now", "com_now", ""],
    ["use xhttpd daily", "use x daily", "use x daily", "use_x x_daily", "use_x_daily"],
    ["wait... what?!", "wait . . . what ? !", "wait what", "", ""],
    ["/r/news is 100% ok", "rnews is ok", "rnews is ok", "rnews_is is_ok", "rnews_is_ok"],
    ["a &amp; b", "a amp ; b", "a amp b", "a_amp", ""],
    ["3.14 snake_case", ". snakecase", "snakecase", "", ""],
    ["Ça va ÜBER", "ça va über", "ça va über", "ça_va va_über", "ça_va_über"],
    ["ΟΔΟΣ İx", "οδος ix", "οδος ix", "οδος_ix", ""],
    ["123 😀", "", "", "", ""],
    ["", "", "", "", ""],
    ["a b c", "a b c", "a b c", "a_b b_c", "a_b_c"],
]


def test_sanitize_goldens(spark):
    df = spark.createDataFrame([(i, g[0]) for i, g in enumerate(GOLDENS)] + [(99, None)], "k int, body string")
    got = {r["k"]: r for r in text_ops.sanitize(df, "body").collect()}
    for i, g in enumerate(GOLDENS):
        r = got[i]
        assert [r["parsed_text"], r["unigrams"], r["bigrams"], r["trigrams"]] == g[1:], g[0]
    assert got[99]["parsed_text"] is None and got[99]["trigrams"] is None


def test_final_sigma_is_kept(spark):
    out = spark.createDataFrame([("ΟΔΟΣ",)], "b string").select(tx.clean("b")).first()[0]
    assert out == "οδος"


@pytest.mark.parametrize("body, bag", [
    ("", ["", "", ""]),
    ("hi", ["hi", "", ""]),
    ("hi there", ["hi", "there", "hi_there", ""]),
    (None, None),
])
def test_term_bag(spark, body, bag):
    df = spark.createDataFrame([(body,)], "body string")
    assert text_ops.with_term_bag(df).first()["terms"] == bag


def test_whitespace_and_links(spark):
    df = spark.createDataFrame([(" a \t\t b ",), ("x http://a.b/c y http://end",)], "b string")
    rows = df.select(tx.normalize_whitespace("b").alias("w"),
                     tx.strip_links(tx.normalize_whitespace("b")).alias("l")).collect()
    assert rows[0]["w"] == " a b "
    # "http://a.b/c " becomes one space next to the space before it; a URL at the end stays.
    assert rows[1]["l"] == "x  y http://end"


words = st.lists(st.sampled_from(["a", "bb", "ccc", "é", "δ"]), min_size=0, max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(words, min_size=1, max_size=4))
def test_gram_counts_per_clause(spark, clauses):
    text = " . ".join(" ".join(c) for c in clauses)
    df = spark.createDataFrame([(text,)], "body string")
    toks = text_ops.with_tokens(df, "body", "t")
    r = toks.select(*[tx.ngrams("t", n).alias(f"g{n}") for n in (1, 2, 3)]).first()
    for n in (1, 2, 3):
        expected = sum(max(0, len(c) - n + 1) for c in clauses)
        assert len(r[f"g{n}"]) == expected
        assert all(not set(g) & set(",.!?:;") for g in r[f"g{n}"])


def test_tokenizer_runs_once_per_row(spark):
    df = spark.createDataFrame([("a b c",)], "body string")
    bags = text_ops.with_term_bag(df)
    counted = text_ops.term_document_frequency(bags, "terms", 1)
    for plan_df in (bags, counted):
        plan = plan_df._jdf.queryExecution().optimizedPlan().toString()
        # The cleaner lower-cases once; a second copy would mean the text is cleaned twice.
        assert plan.count("lower(") == 1


def test_no_python_in_text_plans(spark):
    df = spark.createDataFrame([("a b c",)], "body string")
    plan = text_ops.sanitize(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
