"""Queries built on the trained heads, checked by held-out accuracy, brute force and round trips."""

import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from threadsense.functions import sql as sqlf
from threadsense.operators import comments as cm
from threadsense.operators import text as text_ops
from threadsense.plans import corpus_queries, study, training
from threadsense.sources import feed, stage, tables
from threadsense.streaming import feed as streams


def test_heads_learn_on_enough_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    heads = {r["head"]: r for r in training.train_sentiment_heads(spark, data_dir).collect()}
    labelled = training.labelled_bags(spark, data_dir).count()
    vocab = training.fit_vocabulary(spark, data_dir).count()
    for r in heads.values():
        assert r["train_rows"] + r["test_rows"] == labelled
        assert r["vocabulary_size"] == vocab
        assert r["test_auc"] >= 0.65
    folds = training.cross_validate(spark, data_dir).toPandas()
    split = training.keyed_label_split(spark, data_dir).where("side = 'train'").groupBy("head").count().toPandas()
    for head, group in folds.groupby("head"):
        assert group["rows"].sum() == int(split.loc[split["head"] == head, "count"].iloc[0])
        assert group["auc"].mean() >= 0.6


def test_scores_are_the_heads_sigmoid(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    model, _ = training.train_model(training.labelled_bags(spark, data_dir))
    bags = text_ops.with_term_bag(training.full_corpus(spark, data_dir), "body", "terms", keep_text=False)
    rows = model.probabilities(bags).limit(50).collect()
    index = {t: i for i, t in enumerate(model.vocabulary)}
    for head, col in ((model.positive, "p_pos"), (model.negative, "p_neg")):
        w = head.coefficients.toArray()
        for r in rows:
            z = head.intercept + sum(w[index[t]] for t in set(r["terms"]) if t in index)
            assert math.isclose(r[col], 1 / (1 + math.exp(-z)), rel_tol=1e-9, abs_tol=1e-12)


def test_learned_reports_match_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scored = training.score_corpus(spark, data_dir).toPandas()
    sample_ids = {r["comment_id"] for r in training.keyed_corpus_sample(spark, data_dir).collect()}
    assert set(scored["comment_id"]) == sample_ids
    assert ((scored["p_pos"] > 0.2).astype(int) == scored["is_pos"]).all()
    assert ((scored["p_neg"] > 0.25).astype(int) == scored["is_neg"]).all()
    scored["day"] = pd.to_datetime(scored["created_utc"], unit="s").dt.date
    want = scored.groupby("day").agg(n=("is_pos", "size"), pos=("is_pos", "mean"), neg=("is_neg", "mean"))
    got = training.daily_sentiment(spark, data_dir).toPandas().set_index("date_created")
    assert list(got.index) == sorted(want.index)
    assert (got["n"] == want.loc[got.index, "n"]).all()
    assert ((got["pos"] - want.loc[got.index, "pos"]).abs() < 1e-12).all()
    states = {r["name"] for r in tables.read_regions(spark, data_dir).where("kind in ('state', 'district')").collect()}
    in_state = scored[scored["author_flair_text"].isin(states)]
    want_s = in_state.groupby("author_flair_text").agg(n=("is_pos", "size"), pos=("is_pos", "mean"))
    got_s = training.learned_state_rates(spark, data_dir).toPandas().set_index("state")
    assert set(got_s.index) == set(want_s.index)
    assert (got_s["n"] == want_s.loc[got_s.index, "n"]).all()
    titles = training.learned_top_titles(spark, data_dir).toPandas()
    by_title = scored.groupby("title", dropna=False).agg(pos=("is_pos", "mean"), count=("is_pos", "size"))
    for _, r in titles[titles["list"] == "positive"].iterrows():
        assert abs(by_title.loc[r["title"], "pos"] - r["rate"]) < 1e-12
    top = titles[titles["list"] == "positive"].sort_values("rank")
    keys = list(zip(-top["rate"], -top["count"], top["title"]))
    assert keys == sorted(keys)


def test_both_scorings_of_a_bundle_share_one_corpus(spark, data_root, monkeypatch):
    built, full_corpus = [], training.full_corpus
    monkeypatch.setattr(training, "full_corpus", lambda *given: built.append(given) or full_corpus(*given))
    training.model_bundle_roundtrip(spark, f"{data_root}/sf0.01")
    assert len(built) == 1


def test_bundle_roundtrip_query(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = training.model_bundle_roundtrip(spark, data_dir).collect()
    vocab = training.fit_vocabulary(spark, data_dir).count()
    corpus = corpus_queries.comment_post_corpus(spark, data_dir).count()
    assert {r["head"] for r in rows} == {"positive", "negative"}
    for r in rows:
        assert r["max_abs_diff"] == 0.0 and r["vocabulary_size"] == vocab and r["rows"] == corpus


def test_stream_scores_equal_batch_scores(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    model, _ = training.train_model(training.labelled_bags(spark, data_dir))
    model.save(spark, f"{scratch}/bundle")
    streams.score_stream(spark, tables.table_path(data_dir, "comment_feed"), scratch, f"{scratch}/bundle")
    got = {r["id"]: (r["p_pos"], r["p_neg"], r["is_pos"], r["is_neg"])
           for r in streams.current_scores(spark, scratch).collect()}
    records = feed.valid_records(feed.parse_feed(tables.read_feed(spark, data_dir)))
    latest = cm.latest_versions(records, "id", ["retrieved_on", "feed_offset"]).where(F.col("body").isNotNull())
    batch = model.score(text_ops.with_term_bag(latest, "body", "terms"))
    want = {r["id"]: (r["p_pos"], r["p_neg"], r["is_pos"], r["is_neg"]) for r in batch.collect()}
    assert got == want


def test_resumed_study_matches_fresh_run(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    study.run_study(spark, data_dir, f"{scratch}/stopped", stop_after="model")
    resumed = study.run_study(spark, data_dir, f"{scratch}/stopped")
    assert {name for name, _, reused, _ in resumed if reused} == {"comments", "posts", "labels", "labelled_terms", "model"}
    fresh = {item: path for _, item, _, path in study.run_study(spark, data_dir, f"{scratch}/fresh")}
    for name, item, _, path in resumed:
        if name == "reports":
            a, b = (sorted(map(str, stage.read_latest(spark, p, "csv", header="true").collect())) for p in (path, fresh[item]))
            assert a == b


def test_sql_functions_match_dataframe(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    via_sql = {r["comment_id"]: r["terms"] for r in sqlf.sql_functions(spark, data_dir).collect()}
    via_df = {r["id"]: r["terms"] for r in corpus_queries.term_bags(spark, data_dir).collect()}
    assert via_sql and all(via_df[k] == v for k, v in via_sql.items())


def test_sql_scalar_functions(spark):
    sqlf.register_functions(spark)
    r = spark.sql("""SELECT positive_flag(0.2) AS a, positive_flag(0.21) AS b, negative_flag(0.25) AS c,
                            negative_flag(0.26) AS d, check_state('Texas') AS e, check_state('texas') AS f,
                            check_state(NULL) AS g, check_state('District of Columbia') AS h,
                            check_state('Puerto Rico') AS i, post_key('t3_t3_abc') AS j,
                            clean_text('Hello, World!') AS k, sanitize('hi there') AS l""").first()
    assert (r["a"], r["b"], r["c"], r["d"]) == (0, 1, 0, 1)
    assert (r["e"], r["f"], r["g"], r["h"], r["i"]) == (True, False, False, True, False)
    assert r["j"] == "abc" and r["k"] == "hello , world !" and r["l"] == ["hi", "there", "hi_there", ""]


def test_sample_filters_before_deduplication(spark, data_root):
    plan = training.sampled_corpus(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.split("\n")
    first_aggregate = next(i for i, ln in enumerate(lines) if "Aggregate" in ln)
    sample_filter = next(i for i, ln in enumerate(lines) if "Filter" in ln and "md5" in ln)
    assert sample_filter > first_aggregate  # deeper in the tree: applied before the aggregate
    physical = training.sampled_corpus(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scan = next(ln for ln in physical.split("\n") if "FileScan" in ln and "forum_comments" in ln)
    read_schema = scan[scan.index("ReadSchema"):]
    assert "parent_id" not in read_schema and "distinguished" not in read_schema


@pytest.mark.parametrize("query", [corpus_queries.daily_comment_volume, training.keyed_corpus_sample, training.keyed_label_split])
def test_bodies_stay_out_of_shuffles_that_do_not_need_them(spark, data_root, query):
    plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    read = set(re.findall(r"\bbody#\d+", "".join(line for line in plan.splitlines() if "Relation" in line)))
    shuffled = [line for line in plan.splitlines() if "Aggregate" in line or "Join" in line]
    assert read and shuffled
    assert not any(re.search(rf"{body}\b", line) for body in read for line in shuffled)
