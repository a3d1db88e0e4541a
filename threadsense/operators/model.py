"""Vocabulary, classifier heads, scoring and ranking metrics.

The model is one vocabulary (terms present in at least ``min_df`` labelled
rows, as 0/1 presence features) and two independent L2-regularised logistic
regression heads: positive (label 1) and negative (label -1) versus the rest.
The vocabulary's document frequencies are an ordinary grouped aggregation;
only the chosen terms and their coefficients - the model's parameters - reach
the driver (fitting: ``operators.logistic``). Scoring is a narrow per-row
transform (no shuffle): the vocabulary is broadcast by the vectoriser and the
coefficients travel with the task.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark import SparkContext
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadsense.operators import flags, logistic
from threadsense.operators import sampling
from threadsense.operators.text import explode_terms, term_document_frequency
from threadsense.sources import stage

MIN_DF = 10
REG_PARAM = 1.0
MAX_ITER = 10
FOLDS = 5
HEADS = ("positive", "negative")
HEAD_LABELS = {"positive": 1, "negative": -1}


# --- vocabulary and features ---------------------------------------------------------

def fit_vocabulary(bags: DataFrame, terms: str = "terms", min_df: int = MIN_DF) -> DataFrame:
    """(term, doc_freq) for every term present in at least ``min_df`` rows."""
    return term_document_frequency(bags, terms, min_df)


def collect_vocabulary(vocabulary: DataFrame) -> list[str]:
    """The chosen terms in a fixed (sorted) order, which defines feature positions."""
    terms = sorted(r["term"] for r in vocabulary.select("term").collect())
    if not terms:
        raise ValueError("empty vocabulary: too few labelled rows for the document-frequency cut-off")
    return terms


def vectorizer(vocabulary: list[str], input_col: str = "terms", output_col: str = "features") -> CountVectorizerModel:
    """Binary presence vectoriser over a fixed vocabulary; unknown terms are ignored."""
    # All terms go to the JVM in one call: CountVectorizerModel.from_vocabulary makes one per term, about 12 s for 100,000.
    jvm = SparkContext.getOrCreate()._jvm
    strings = jvm.java.lang.Class.forName("[Ljava.lang.String;")
    terms = jvm.com.fasterxml.jackson.databind.ObjectMapper().readValue(json.dumps(vocabulary), strings)
    model = CountVectorizerModel(JavaWrapper._new_java_obj("org.apache.spark.ml.feature.CountVectorizerModel", terms))
    return model.setInputCol(input_col).setOutputCol(output_col).setBinary(True)


def presence_pairs(bags: DataFrame, vocabulary: DataFrame, id_col: str, terms: str = "terms") -> DataFrame:
    """(id, term) for every vocabulary term present in a row's bag, once per row.

    Adaptive execution broadcasts the vocabulary if its measured size allows it.
    """
    pairs = explode_terms(bags.select(id_col, terms), terms, "term", distinct=True)
    return pairs.join(vocabulary.select("term"), "term", "left_semi").select(id_col, "term")


# --- heads ---------------------------------------------------------------------------

def fit_heads(train: DataFrame, fits: list[logistic.Fit], max_iter: int = MAX_ITER,
              features_col: str = "features") -> list[LogisticRegressionModel]:
    """L2 logistic regressions with standardised penalty and an unpenalised intercept, fitted side by side."""
    return [_as_model(*found) for found in logistic.fit(train, fits, max_iter, features_col)]


def _as_model(coefficients: np.ndarray, intercept: float) -> LogisticRegressionModel:
    sc = SparkSession.active().sparkContext
    name = "org.apache.spark.ml.classification.LogisticRegressionModel"
    java = JavaWrapper._new_java_obj(name, LogisticRegression().uid, _py2java(sc, Vectors.dense(coefficients)), intercept)
    return LogisticRegressionModel(java)


def fit_head(train: DataFrame, label_col: str, reg_param: float = REG_PARAM,
             max_iter: int = MAX_ITER, features_col: str = "features") -> LogisticRegressionModel:
    return fit_heads(train, [logistic.Fit(label_col, F.lit(True), reg_param)], max_iter, features_col)[0]


def head_probability(model: LogisticRegressionModel, df: DataFrame, out: str,
                     features_col: str = "features") -> DataFrame:
    """Add P(class 1) of one head as a double column ``out``."""
    m = model.copy()
    tmp = f"__{out}"
    m.setFeaturesCol(features_col)
    m.setProbabilityCol(f"{tmp}_prob").setRawPredictionCol(f"{tmp}_raw").setPredictionCol(f"{tmp}_pred")
    scored = m.transform(df)
    return scored.withColumn(out, vector_to_array(F.col(f"{tmp}_prob"))[1]) \
                 .drop(f"{tmp}_prob", f"{tmp}_raw", f"{tmp}_pred")


def head_weights(spark: SparkSession, head: str, model: LogisticRegressionModel,
                 vocabulary: list[str]) -> DataFrame:
    """(head, term, weight) per vocabulary term plus a NULL-term row with the intercept."""
    coef = model.coefficients.toArray().tolist()
    rows = [(head, t, float(w)) for t, w in zip(vocabulary, coef)]
    rows.append((head, None, float(model.intercept)))
    schema = T.StructType([T.StructField("head", T.StringType()), T.StructField("term", T.StringType()),
                           T.StructField("weight", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


# --- metrics -------------------------------------------------------------------------

def roc_auc(df: DataFrame, score: str, label: str, buckets: int | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Exact area under the ROC curve, with positive and negative counts, as one row.

    Given the columns ``by``, one row for each of their values, all from one query; rows with a NULL there take no part.

    AUC = P(score of a random label-1 row > score of a random label-0 row), ties
    counting one half. Rows are first reduced to one record per distinct
    score. Distinct scores are then cut into ranges at approximate quantiles;
    within a range a window computes the negatives below each score, and a
    small per-range total gives each range's offset, so no single task ever
    holds every score. NULL when either class is empty.
    """
    spark = df.sparkSession
    pairs = df.select(*by, F.col(score).cast("double").alias("s"), F.col(label).cast("int").alias("y")) \
              .where(F.col("s").isNotNull() & F.col("y").isNotNull())
    per = pairs.groupBy(*by, "s").agg(
        F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).cast("double").alias("p"),
        F.sum(F.when(F.col("y") == 1, 0).otherwise(1)).cast("double").alias("q"))
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = [] if n <= 1 else sorted(set(per.approxQuantile("s", [i / n for i in range(1, n)], 0.001)))
    if bounds:
        edges = F.array(*[F.lit(float(b)) for b in bounds])
        bucket = F.size(F.filter(edges, lambda b: F.col("s") > b))
    else:
        bucket = F.lit(0)
    per_b = per.withColumn("bucket", bucket)
    below = Window.partitionBy(*by, "bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    within = per_b.withColumn("q_in", F.coalesce(F.sum("q").over(below), F.lit(0.0)))
    totals = per_b.groupBy(*by, "bucket").agg(F.sum("q").alias("qt"))
    before = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "bucket", F.coalesce(F.sum("qt").over(before), F.lit(0.0)).alias("q_off"))
    joined = within.join(F.broadcast(offsets), [*by, "bucket"])
    agg = joined.groupBy(*by).agg(
        F.sum(F.col("p") * (F.col("q_off") + F.col("q_in") + F.col("q") * 0.5)).alias("hits"),
        F.sum("p").alias("P"), F.sum("q").alias("Q"))
    return agg.select(
        *by, F.when((F.col("P") > 0) & (F.col("Q") > 0), F.col("hits") / (F.col("P") * F.col("Q"))).alias("auc"),
        F.coalesce(F.col("P"), F.lit(0.0)).cast("long").alias("positives"),
        F.coalesce(F.col("Q"), F.lit(0.0)).cast("long").alias("negatives"))


def threshold_table(scored: DataFrame, score: str, label: str, cuts: tuple[int, ...] = tuple(range(5, 100, 5))) -> DataFrame:
    """What flagging scores above each cut, in per cent, catches: one pass over the rows for all cuts.

    ``precision`` is NULL if nothing is flagged, ``recall`` if there is nothing to catch.
    """
    hit = F.col(label) == 1
    above = [(cut, F.col(score) > cut / 100) for cut in cuts]
    found = F.array(*[F.struct(F.lit(cut).alias("cut_pct"), F.count_if(over).alias("flagged"), F.count_if(over & hit).alias("hits")) for cut, over in above])
    return (scored.agg(F.count("*").alias("rows"), F.count_if(hit).alias("positives"), found.alias("found"))
            .select("rows", "positives", F.inline("found"))
            .select("cut_pct", "rows", "positives", "flagged", "hits", F.try_divide("hits", "flagged").alias("precision"),
                    F.try_divide("hits", "positives").alias("recall")))


def binned_roc_auc(df: DataFrame, score: str, label: str, num_bins: int = 1000) -> float | None:
    """Area under the ROC curve from at most ``num_bins`` score bins (MLlib's evaluator)."""
    data = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y")) \
             .where(F.col("s").isNotNull() & F.col("y").isNotNull())
    counts = data.agg(F.sum("y").alias("p"), F.count(F.lit(1)).alias("n")).first()
    if not counts["n"] or not counts["p"] or counts["p"] == counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y",
                                              metricName="areaUnderROC", numBins=num_bins)
    return float(evaluator.evaluate(data))


def cross_validate(train: DataFrame, label_col: str, key: str = "input_id", folds: int = FOLDS,
                   seed: int = 45, reg_params: tuple[float, ...] = (REG_PARAM,),
                   max_iter: int = MAX_ITER) -> tuple[float, list[dict]]:
    """K-fold cross-validation with folds keyed by ``key``; returns the best regularisation and per-fold metrics.

    Folds come from a keyed draw, so rows sharing a key stay in one fold and the
    assignment does not depend on partitioning.
    """
    return _cross_validate(train, label_col, key, folds, seed, reg_params, max_iter, [])[:2]


def cross_validate_and_refit(train: DataFrame, label_col: str, key: str = "input_id", folds: int = FOLDS,
                             seed: int = 45, reg_params: tuple[float, ...] = (REG_PARAM,),
                             max_iter: int = MAX_ITER) -> tuple[float, list[dict], LogisticRegressionModel]:
    """As ``cross_validate``, with the head fitted on all rows under the best regularisation."""
    # With a single candidate the refit is known beforehand and runs beside the folds.
    whole = [logistic.Fit(label_col, F.lit(True), reg_params[0])] if len(reg_params) == 1 else []
    best, results, fitted = _cross_validate(train, label_col, key, folds, seed, reg_params, max_iter, whole)
    return best, results, fitted[0] if fitted else fit_head(train, label_col, best, max_iter)


def _cross_validate(train, label_col, key, folds, seed, reg_params, max_iter, others):
    """The best regularisation, per-fold metrics and the models of ``others``, which are fitted beside the folds."""
    data = train.withColumn("__fold", sampling.fold_number(key, folds, seed))
    tasks = [(reg, k) for reg in reg_params for k in range(folds)]
    fitted = fit_heads(data, [logistic.Fit(label_col, F.col("__fold") != k, reg) for reg, k in tasks] + others, max_iter)

    # Each row is scored by the model that has not seen its fold, and one query measures all folds.
    scored = data
    for i, model in enumerate(fitted[:len(tasks)]):
        scored = head_probability(model, scored, f"__p{i}")
    own = [F.struct(F.lit(r).alias("__reg"), F.coalesce(*[F.when(F.col("__fold") == k, F.col(f"__p{r * folds + k}"))
                                                          for k in range(folds)]).alias("__p")) for r in range(len(reg_params))]
    areas = roc_auc(scored.select("__fold", label_col, F.inline(F.array(*own))), "__p", label_col, by=("__reg", "__fold"))
    found = {(m["__reg"], m["__fold"]): (m["positives"] + m["negatives"], m["auc"]) for m in areas.collect()}
    results = []
    for i, (reg, k) in enumerate(tasks):
        rows, auc = found.get((i // folds, k), (0, None))
        results.append({"reg_param": reg, "fold": k + 1, "rows": rows, "auc": auc})

    def mean_auc(reg):
        vals = [r["auc"] for r in results if r["reg_param"] == reg and r["auc"] is not None]
        return sum(vals) / len(vals) if vals else float("-inf")
    best = max(reg_params, key=mean_auc)
    return best, results, fitted[len(tasks):]


# --- the bundle ----------------------------------------------------------------------

@dataclass
class SentimentModel:
    """Vocabulary, both heads and both thresholds: everything needed to score."""

    vocabulary: list[str]
    positive: LogisticRegressionModel
    negative: LogisticRegressionModel
    pos_threshold: float = flags.POSITIVE_THRESHOLD
    neg_threshold: float = flags.NEGATIVE_THRESHOLD
    metrics: dict = field(default_factory=dict)

    def probabilities(self, df: DataFrame, terms: str = "terms") -> DataFrame:
        """Add ``p_pos`` and ``p_neg``. Bags must not be NULL: drop NULL bodies before building them
        (a filter on the bag itself would be pushed below, and so repeat, the cleaner)."""
        feats = vectorizer(self.vocabulary, terms, "__features").transform(df)
        scored = head_probability(self.positive, feats, "p_pos", "__features")
        scored = head_probability(self.negative, scored, "p_neg", "__features")
        return scored.drop("__features")

    def score(self, df: DataFrame, terms: str = "terms") -> DataFrame:
        """Add ``p_pos``, ``p_neg`` and the 0/1 flags ``is_pos``, ``is_neg``."""
        return flags.threshold_flags(self.probabilities(df, terms), "p_pos", "p_neg",
                                     self.pos_threshold, self.neg_threshold)

    def save(self, spark: SparkSession, path: str, replace: bool = False) -> str:
        """Store the bundle as a new version folder under ``path``; refuse to replace unless asked."""
        if not replace and stage.latest_version(spark, path, BUNDLE_MARKER) is not None:
            raise FileExistsError(f"a model bundle already exists at {path}; pass replace=True")
        target = f"{path}/{stage.new_version_name()}"
        vocab = spark.createDataFrame(list(enumerate(self.vocabulary)), "index int, term string")
        vocab.coalesce(1).write.mode("errorifexists").parquet(f"{target}/vocabulary")
        self.positive.write().save(f"{target}/positive")
        self.negative.write().save(f"{target}/negative")
        meta = json.dumps({"pos_threshold": self.pos_threshold, "neg_threshold": self.neg_threshold,
                           "vocabulary_size": len(self.vocabulary), "metrics": self.metrics})
        # Written last: its success marker is what makes the version complete.
        spark.createDataFrame([(meta,)], "value string").coalesce(1).write.mode("errorifexists") \
             .text(f"{target}/meta")
        return target

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        """Load the newest complete bundle version under ``path``; no training data is read."""
        target = stage.latest_version(spark, path, BUNDLE_MARKER)
        if target is None:
            raise FileNotFoundError(f"no complete model bundle under {path}")
        meta = json.loads(spark.read.text(f"{target}/meta").first()["value"])
        rows = spark.read.parquet(f"{target}/vocabulary").orderBy("index").select("term").collect()
        vocabulary = [r["term"] for r in rows]
        return cls(vocabulary, LogisticRegressionModel.load(f"{target}/positive"),
                   LogisticRegressionModel.load(f"{target}/negative"),
                   meta["pos_threshold"], meta["neg_threshold"], meta.get("metrics", {}))


BUNDLE_MARKER = "meta/_SUCCESS"
