"""Vocabulary, heads, metrics and the model bundle."""

import math
import random

import pytest
from pyspark.sql import functions as F

from threadsense.operators import model as ml
from threadsense.operators import sampling
from threadsense.operators import text as text_ops


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    hits = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return hits / (len(pos) * len(neg))


def test_auc_small_golden(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int")
    r = ml.roc_auc(df, "s", "y").first()
    assert (r["auc"], r["positives"], r["negatives"]) == (0.875, 2, 2)


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_auc_matches_brute_force_with_ties(spark, buckets):
    rnd = random.Random(buckets)
    pairs = [(round(rnd.random(), 2), rnd.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(pairs, "s double, y int")
    got = ml.roc_auc(df, "s", "y", buckets=buckets).first()["auc"]
    assert math.isclose(got, brute_auc(pairs), abs_tol=1e-12)
    assert abs(ml.binned_roc_auc(df, "s", "y") - got) <= 0.005


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, y int")
    assert ml.roc_auc(df, "s", "y").first()["auc"] is None


@pytest.mark.parametrize("buckets", [1, 8])
def test_auc_of_each_group_matches_brute_force(spark, buckets):
    rnd = random.Random(buckets)
    rows = [(rnd.choice(["a", "b", None]), round(rnd.random(), 2), rnd.randint(0, 1)) for _ in range(400)] + [("one class", 0.5, 1)]
    found = ml.roc_auc(spark.createDataFrame(rows, "g string, s double, y int"), "s", "y", buckets, by=("g",)).collect()
    assert sorted(r["g"] for r in found) == ["a", "b", "one class"]
    for r in found:
        pairs = [(s, y) for g, s, y in rows if g == r["g"]]
        assert r["positives"] + r["negatives"] == len(pairs)
        assert r["auc"] == pytest.approx(brute_auc(pairs), abs=1e-12)


def test_vocabulary_cut_off_is_inclusive(spark):
    rows = [(["ten", "nine", "nine"],)] * 9 + [(["ten"],)]
    df = spark.createDataFrame(rows, "terms array<string>")
    got = {r["term"]: r["doc_freq"] for r in ml.fit_vocabulary(df).collect()}
    assert got == {"ten": 10}


def test_vectorizer_sends_its_vocabulary_at_once(spark, monkeypatch):
    # Made-up terms, some with characters that need escaping.
    vocab = sorted({f"term{i}" for i in range(2000)} | {'a"b', "a\\b", "a\nb", "a\0b", "né", "\U0001f600", "x y"})
    client = spark.sparkContext._gateway._gateway_client
    sent, send = [], client.send_command
    monkeypatch.setattr(client, "send_command", lambda command, *a, **b: sent.append(1) or send(command, *a, **b))
    model = ml.vectorizer(vocab)
    assert len(sent) < 1000
    monkeypatch.undo()
    assert list(model.vocabulary) == vocab
    bags = spark.createDataFrame([(["term7", "a\nb", "term7", "unknown"],)], "terms array<string>")
    found = model.transform(bags).first()["features"]
    assert [vocab[i] for i in found.indices] == ["a\nb", "term7"] and found.values.tolist() == [1.0, 1.0]


def test_presence_pairs(spark):
    bags = spark.createDataFrame([("r1", ["a", "a", "z"]), ("r2", ["b"])], "id string, terms array<string>")
    vocab = spark.createDataFrame([("a",), ("b",)], "term string")
    got = sorted(tuple(r) for r in ml.presence_pairs(bags, vocab, "id", "terms").collect())
    assert got == [("r1", "a"), ("r2", "b")]


def test_keyed_split_is_disjoint_complete_and_partition_free(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    train, test = sampling.keyed_split(df, "k", 43)
    a, b = {r["k"] for r in train.collect()}, {r["k"] for r in test.collect()}
    assert not a & b and len(a | b) == 2000 and 800 < len(a) < 1200
    again, _ = sampling.keyed_split(df.repartition(7), "k", 43)
    assert {r["k"] for r in again.collect()} == a


def _toy_bags(spark, n=240):
    # Made-up labelled texts: "good" words lean positive, "bad" words lean negative.
    rnd = random.Random(5)
    rows = []
    for i in range(n):
        label = rnd.choice([1, -1, 0])
        words = ["good"] * (label == 1) + ["bad"] * (label == -1) + rnd.sample(["x", "y", "z", "w", "good", "bad"], 3)
        rows.append((f"id{i}", label, " ".join(words)))
    df = spark.createDataFrame(rows, "input_id string, labeldjt int, body string")
    return text_ops.with_term_bag(df, "body", "terms")


def _objective(rows, weights, intercept, std, reg=1.0):
    loss = 0.0
    for x, y in rows:
        z = intercept + sum(weights[j] for j in x)
        p = 1 / (1 + math.exp(-z))
        loss -= y * math.log(max(p, 1e-300)) + (1 - y) * math.log(max(1 - p, 1e-300))
    return loss / len(rows) + 0.5 * reg * sum((w * s) ** 2 for w, s in zip(weights, std))


def test_scores_are_sigmoid_and_objective_near_minimum(spark):
    bags = _toy_bags(spark)
    vocab = ml.collect_vocabulary(ml.fit_vocabulary(bags))
    feats = ml.vectorizer(vocab).transform(bags.withColumn("y", (F.col("labeldjt") == 1).cast("int")))
    fast, slow = ml.fit_head(feats, "y"), ml.fit_head(feats, "y", max_iter=200)
    scored = ml.head_probability(fast, feats, "p").collect()
    w, b = fast.coefficients.toArray(), fast.intercept
    for r in scored[:20]:
        z = b + sum(w[i] for i in r["features"].indices)
        assert math.isclose(r["p"], 1 / (1 + math.exp(-z)), rel_tol=1e-9)
    data = [(list(r["features"].indices), r["y"]) for r in scored]
    n = len(data)
    std = []
    for j in range(len(vocab)):
        col = [1.0 if j in x else 0.0 for x, _ in data]
        mean = sum(col) / n
        std.append(math.sqrt(sum((c - mean) ** 2 for c in col) / (n - 1)))
    f_fast = _objective(data, fast.coefficients.toArray(), fast.intercept, std)
    f_slow = _objective(data, slow.coefficients.toArray(), slow.intercept, std)
    assert f_fast <= f_slow * 1.01


def test_bundle_roundtrip_and_refusal(spark, scratch):
    bags = _toy_bags(spark)
    vocab = ml.collect_vocabulary(ml.fit_vocabulary(bags))
    feats = ml.vectorizer(vocab).transform(bags.withColumn("yp", (F.col("labeldjt") == 1).cast("int"))
                                               .withColumn("yn", (F.col("labeldjt") == -1).cast("int")))
    model = ml.SentimentModel(vocab, ml.fit_head(feats, "yp"), ml.fit_head(feats, "yn"))
    path = f"{scratch}/bundle"
    model.save(spark, path)
    with pytest.raises(FileExistsError):
        model.save(spark, path)
    model.save(spark, path, replace=True)
    loaded = ml.SentimentModel.load(spark.newSession(), path)
    assert loaded.vocabulary == vocab
    a = {r["input_id"]: (r["p_pos"], r["p_neg"], r["is_pos"]) for r in model.score(bags).collect()}
    b = {r["input_id"]: (r["p_pos"], r["p_neg"], r["is_pos"]) for r in loaded.score(bags).collect()}
    assert a == b


def test_cross_validation_folds_cover_rows(spark):
    bags = _toy_bags(spark)
    vocab = ml.collect_vocabulary(ml.fit_vocabulary(bags))
    feats = ml.vectorizer(vocab).transform(bags.withColumn("y", (F.col("labeldjt") == -1).cast("int")))
    best, folds = ml.cross_validate(feats, "y", "input_id", 5, 45)
    assert best == 1.0 and [f["fold"] for f in folds] == [1, 2, 3, 4, 5]
    assert sum(f["rows"] for f in folds) == feats.count()
    assert sum(f["auc"] for f in folds) / 5 > 0.6


def test_one_query_measures_all_folds_by_the_models_that_have_not_seen_them(spark, monkeypatch):
    bags = _toy_bags(spark).coalesce(1)
    feats = ml.vectorizer(["bad", "good", "x", "y"]).transform(bags.withColumn("y", (F.col("labeldjt") == 1).cast("int")))
    models, measured, fit_heads, roc_auc = [], [], ml.fit_heads, ml.roc_auc
    monkeypatch.setattr(ml, "fit_heads", lambda *a: models.extend(fit_heads(*a)) or models)
    monkeypatch.setattr(ml, "roc_auc", lambda *a, **b: measured.append(1) or roc_auc(*a, **b))
    _, folds = ml.cross_validate(feats, "y", "input_id", 2, 45, reg_params=(1.0, 0.1), max_iter=2)
    assert len(measured) == 1 and [(f["reg_param"], f["fold"]) for f in folds] == [(1.0, 1), (1.0, 2), (0.1, 1), (0.1, 2)]
    rows = feats.select(sampling.fold_number("input_id", 2, 45) + 1, "features", "y").collect()
    for f, model in zip(folds, models):
        held = [(model.intercept + sum(model.coefficients[int(i)] for i in x.indices), y) for fold, x, y in rows if fold == f["fold"]]
        assert f["rows"] == len(held) and math.isclose(f["auc"], brute_auc(held), abs_tol=1e-9)
