"""Training, scoring and model-evaluation jobs, and the queries built on them.

Training reads labelled term bags, fits the vocabulary on all of them (before
any split), then for each head draws a keyed train/test split, cross-validates
on the train half, refits on the whole train half and measures the test half.
Scoring applies a saved bundle to the corpus; the corpus is sampled by a keyed
predicate on the comment id *before* de-duplication, joining and text
cleaning, so only the sampled fifth is ever cleaned.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsense.operators import comments as cm
from threadsense.operators import model as ml
from threadsense.operators import rates, sampling
from threadsense.operators import text as text_ops
from threadsense.operators.logistic import Fit
from threadsense.plans import corpus_queries
from threadsense.session import fresh_work_dir
from threadsense.sources import stage, tables

SCORED_COLUMNS = ["comment_id", "link_id", "created_utc", "title", "author_flair_text",
                  "submission_score", "comments_score", "p_pos", "p_neg", "is_pos", "is_neg"]


# --- building blocks -----------------------------------------------------------------

def labelled_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows with the term bag of their comment's latest non-NULL body."""
    return cm.labelled_term_bags(tables.read_labels(spark, data_dir), tables.read_comments(spark, data_dir))


def with_targets(bags: DataFrame) -> DataFrame:
    return bags.withColumn("label_pos", cm.binarize("labeldjt", 1)) \
               .withColumn("label_neg", cm.binarize("labeldjt", -1))


@dataclass
class HeadReport:
    head: str
    train_rows: int
    test_rows: int
    vocabulary_size: int
    test_auc: float | None
    folds: list[dict]


# With these, Spark joins the small partitions of a kept table up to 32 MB.
SIZE_BY_BYTES = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
                 "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
                 "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}


def training_features(feats: DataFrame) -> DataFrame:
    """Persist the training features in partitions of 32 MB.

    Every optimiser step is a job in which each partition exchanges sums for all its terms, so many tiny ones
    would cost more than the arithmetic. Spark sizes them by the bytes it measures in the shuffle, not by the cores it has.
    """
    conf = feats.sparkSession.conf
    before = {name: conf.get(name) for name in SIZE_BY_BYTES}
    for name, value in SIZE_BY_BYTES.items():
        conf.set(name, value)
    try:
        kept = feats.hint("rebalance").persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
    finally:
        for name, value in before.items():
            conf.set(name, value)
    return kept


def vocabulary_and_features(bags: DataFrame, min_df: int = ml.MIN_DF) -> tuple[list[str], DataFrame]:
    """Fit the vocabulary on all bags and return it with the persisted training features.

    The bags feed both steps, so they are kept while both run: the comment table
    is scanned and the text cleaned once.
    """
    bags = bags.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vocabulary = ml.collect_vocabulary(ml.fit_vocabulary(bags, "terms", min_df))
        feats = training_features(ml.vectorizer(vocabulary, "terms", "features").transform(with_targets(bags))
                                  .select("input_id", "features", "label_pos", "label_neg"))
    finally:
        bags.unpersist()
    return vocabulary, feats


def train_model(bags: DataFrame, min_df: int = ml.MIN_DF, reg_params: tuple[float, ...] = (ml.REG_PARAM,),
                max_iter: int = ml.MAX_ITER, folds: int = ml.FOLDS) -> tuple[ml.SentimentModel, list[HeadReport]]:
    """Fit the vocabulary and both heads with keyed splits and cross-validation."""
    vocabulary, feats = vocabulary_and_features(bags, min_df)

    def one_head(head):
        label = "label_pos" if head == "positive" else "label_neg"
        train, test = sampling.keyed_split(feats, "input_id", sampling.SPLIT_SEEDS[head])

        best_reg, fold_rows, fitted = ml.cross_validate_and_refit(train, label, "input_id", folds,
                                                                  sampling.FOLD_SEEDS[head], reg_params, max_iter)
        m = ml.roc_auc(ml.head_probability(fitted, test, "p"), "p", label).first()
        report = HeadReport(head, train.count(), int(m["positives"] + m["negatives"]),
                            len(vocabulary), m["auc"], fold_rows)
        return fitted, report

    try:
        # The heads are independent: train them concurrently.
        with ThreadPoolExecutor(max_workers=len(ml.HEADS)) as pool:
            done = dict(zip(ml.HEADS, pool.map(one_head, ml.HEADS)))
    finally:
        feats.unpersist()
    heads = {h: done[h][0] for h in ml.HEADS}
    reports = [done[h][1] for h in ml.HEADS]
    metrics = {r.head: {"train_rows": r.train_rows, "test_rows": r.test_rows, "test_auc": r.test_auc,
                        "folds": r.folds} for r in reports}
    return ml.SentimentModel(vocabulary, heads["positive"], heads["negative"], metrics=metrics), reports


def train_and_save(spark: SparkSession, data_dir: str, bundle_dir: str,
                   replace: bool = False) -> tuple[ml.SentimentModel, list[HeadReport]]:
    model, reports = train_model(labelled_bags(spark, data_dir))
    model.save(spark, bundle_dir, replace=replace)
    return model, reports


def sampled_corpus(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                   seed: int = sampling.SAMPLE_SEED) -> DataFrame:
    """The keyed sample of the corpus, filtered on the comment id before any other work."""
    return cm.corpus_from_snapshots(tables.read_comments(spark, data_dir), tables.read_posts(spark, data_dir),
                                    keep=sampling.sample_predicate("id", fraction, seed))


def full_corpus(spark: SparkSession, data_dir: str, columns: list[str] = cm.CORPUS_COLUMNS) -> DataFrame:
    return cm.corpus_from_snapshots(tables.read_comments(spark, data_dir), tables.read_posts(spark, data_dir), columns=columns)


def score_table(model: ml.SentimentModel, corpus: DataFrame) -> DataFrame:
    """Scored corpus rows: the corpus columns, both probabilities and both flags."""
    bags = text_ops.with_term_bag(corpus, "body", "terms")
    return model.score(bags, "terms").select(*SCORED_COLUMNS)


def score_and_store(spark: SparkSession, data_dir: str, bundle_dir: str, scored_dir: str) -> DataFrame:
    """Load the saved bundle, score the sampled corpus and store the flags (no bags or vectors)."""
    model = ml.SentimentModel.load(spark, bundle_dir)
    stage.write_version(score_table(model, sampled_corpus(spark, data_dir)), scored_dir)
    return stage.read_latest(spark, scored_dir)


def scored_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save, reload and score the keyed 20% sample; returns the stored scored table."""
    work = fresh_work_dir(spark, "score")
    train_and_save(spark, data_dir, f"{work}/bundle")
    return score_and_store(spark, data_dir, f"{work}/bundle", f"{work}/scored")


# --- queries -------------------------------------------------------------------------

def labelled_term_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled comments as term bags, stored as a stage table and read back."""
    path = f"{fresh_work_dir(spark, 'labelled')}/labelled_term_bags"
    stored, _ = stage.materialize(spark, path, lambda: labelled_bags(spark, data_dir))
    return stored


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term present in at least ten labelled comments, with its document frequency."""
    return ml.fit_vocabulary(labelled_bags(spark, data_dir))


def keyed_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row once per head, with its keyed train/test side."""
    # Only whether a body is there matters, so the text itself stays out of the shuffle.
    marked = tables.read_comments(spark, data_dir).withColumn("body", F.when(F.col("body").isNotNull(), F.lit("")))
    rows = cm.labelled_comments(tables.read_labels(spark, data_dir), marked).where(F.col("body").isNotNull())
    sides = F.array(*[F.struct(F.lit(h).alias("head"), sampling.split_side("input_id", sampling.SPLIT_SEEDS[h]).alias("side"))
                      for h in ml.HEADS])
    return (rows.select("input_id", "labeldjt", F.explode(sides).alias("s"))
            .select("s.head", "input_id", "labeldjt", "s.side"))


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both heads fitted on all labelled rows: a weight per vocabulary term plus the intercept."""
    vocabulary, feats = vocabulary_and_features(labelled_bags(spark, data_dir))
    try:
        fitted = ml.fit_heads(feats, [Fit(label, F.lit(True), ml.REG_PARAM) for label in ("label_pos", "label_neg")])
    finally:
        feats.unpersist()
    pos = ml.head_weights(spark, "positive", fitted[0], vocabulary)
    return pos.unionByName(ml.head_weights(spark, "negative", fitted[1], vocabulary))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per head and fold: rows in the fold and the held-out area under the ROC curve."""
    _, feats = vocabulary_and_features(labelled_bags(spark, data_dir))

    def one_head(head):
        label = "label_pos" if head == "positive" else "label_neg"
        train, _ = sampling.keyed_split(feats, "input_id", sampling.SPLIT_SEEDS[head])
        _, folds = ml.cross_validate(train, label, "input_id", ml.FOLDS, sampling.FOLD_SEEDS[head])
        return [(head, f["fold"], f["rows"], f["auc"]) for f in folds]

    try:
        with ThreadPoolExecutor(max_workers=len(ml.HEADS)) as pool:
            rows = [r for part in pool.map(one_head, ml.HEADS) for r in part]
    finally:
        feats.unpersist()
    return spark.createDataFrame(rows, "head string, fold int, rows bigint, auc double")


def evaluate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each head catches and gets wrong on its test side at every cut-off from 5 to 95 per cent."""
    _, feats = vocabulary_and_features(labelled_bags(spark, data_dir))

    def one_head(head):
        label = "label_pos" if head == "positive" else "label_neg"
        train, test = sampling.keyed_split(feats, "input_id", sampling.SPLIT_SEEDS[head])
        scored = ml.head_probability(ml.fit_head(train, label), test, "p")
        return stage.stored(ml.threshold_table(scored, "p", label).select(F.lit(head).alias("head"), "*"), "thresholds")

    try:
        with ThreadPoolExecutor(max_workers=len(ml.HEADS)) as pool:
            positive, negative = pool.map(one_head, ml.HEADS)
    finally:
        feats.unpersist()
    return positive.unionAll(negative)


def train_sentiment_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both heads, save them as one bundle and report sizes and held-out AUC."""
    _, reports = train_and_save(spark, data_dir, f"{fresh_work_dir(spark, 'train')}/bundle")
    rows = [(r.head, r.train_rows, r.test_rows, r.vocabulary_size, r.test_auc) for r in reports]
    return spark.createDataFrame(
        rows, "head string, train_rows bigint, test_rows bigint, vocabulary_size bigint, test_auc double")


def score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both heads' class-1 probabilities for every corpus comment."""
    model, _ = train_model(labelled_bags(spark, data_dir))
    bags = text_ops.with_term_bag(full_corpus(spark, data_dir), "body", "terms")
    return model.probabilities(bags).select("comment_id", "p_pos", "p_neg")


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed 20% corpus sample scored by the saved bundle, with 0/1 flags."""
    return scored_sample(spark, data_dir)


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of scored comments flagged positive and negative (the headline question)."""
    return rates.rates_by_day(scored_sample(spark, data_dir), with_count=True)


def learned_state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates per state flair from the trained heads' flags."""
    return rates.rates_by_region(scored_sample(spark, data_dir), tables.read_regions(spark, data_dir),
                                 with_count=True)


def learned_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten titles by positive and by negative rate under the trained heads."""
    return rates.top_titles_both(scored_sample(spark, data_dir))


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the trained model and of its bundle, reloaded in a fresh session, agree exactly.

    Both score each comment side by side, so the corpus is built and its text cleaned once.
    """
    bundle = f"{fresh_work_dir(spark, 'bundle')}/bundle"
    model, _ = train_and_save(spark, data_dir, bundle)
    fresh = spark.newSession()
    reloaded = ml.SentimentModel.load(fresh, bundle)
    bags = text_ops.with_term_bag(full_corpus(fresh, data_dir), "body", "terms")
    before = model.probabilities(bags).withColumnsRenamed({"p_pos": "b_pos", "p_neg": "b_neg"})
    diff = reloaded.probabilities(before).agg(
        F.count("*").alias("rows"),
        F.max(F.abs(F.col("p_pos") - F.col("b_pos"))).alias("positive"),
        F.max(F.abs(F.col("p_neg") - F.col("b_neg"))).alias("negative")).first()
    rows = [(head, diff["rows"], diff[head] or 0.0, len(reloaded.vocabulary)) for head in ml.HEADS]
    return spark.createDataFrame(rows, "head string, rows bigint, max_abs_diff double, vocabulary_size bigint")


def keyed_corpus_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable 20% corpus sample with each row's draw ``u``."""
    corpus = cm.corpus_from_snapshots(tables.read_comments(spark, data_dir), tables.read_posts(spark, data_dir),
                                      keep=sampling.sample_predicate("id"), with_body=False)
    return sampling.keyed_sample(corpus, "comment_id").select(
        "comment_id", "link_id", "created_utc", "title", "author_flair_text", "submission_score",
        "comments_score", "u")


def vectorize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """(comment_id, term) for each training-vocabulary term present in a corpus comment."""
    # The vocabulary is stored as a small table: reading it back gives its exact
    # size for the broadcast check without keeping anything cached.
    path = f"{fresh_work_dir(spark, 'vocabulary')}/vocabulary"
    vocab, _ = stage.materialize(spark, path, lambda: ml.fit_vocabulary(labelled_bags(spark, data_dir)))
    bags = text_ops.with_term_bag(full_corpus(spark, data_dir), "body", "terms")
    return ml.presence_pairs(bags, vocab, "comment_id", "terms")


def corpus_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency of corpus terms used by ten or more comments, flagged if in the vocabulary."""
    bags = text_ops.with_term_bag(full_corpus(spark, data_dir, ["body"]), "body", "terms")
    corpus_df = ml.fit_vocabulary(bags, "terms", ml.MIN_DF)
    vocab = ml.fit_vocabulary(labelled_bags(spark, data_dir)).select(
        "term", F.lit(True).alias("in_vocabulary"))
    return corpus_df.join(vocab, "term", "left").select(
        "term", "doc_freq", F.coalesce(F.col("in_vocabulary"), F.lit(False)).alias("in_vocabulary"))




def _keyed_u_sql(seed: int, key: str) -> str:
    return f"(('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT / 4294967296.0)"


LABELLED_TERM_BAGS_SQL = corpus_queries.BAGS_SQL + """
SELECT input_id, labeldem, labelgop, labeldjt, terms FROM labelled_bags"""

FIT_VOCABULARY_SQL = corpus_queries.BAGS_SQL + "SELECT term, doc_freq FROM vocabulary"

CORPUS_TERM_FREQUENCIES_SQL = corpus_queries.BAGS_SQL + """
SELECT f.term, f.doc_freq, v.term IS NOT NULL AS in_vocabulary
FROM (SELECT term, count(*) AS doc_freq
      FROM (SELECT comment_id, unnest(list_distinct(terms)) AS term FROM corpus_bags) t
      GROUP BY term HAVING count(*) >= 10) f
LEFT JOIN vocabulary v ON f.term = v.term"""

VECTORIZE_CORPUS_SQL = corpus_queries.BAGS_SQL + """
SELECT DISTINCT p.comment_id, p.term
FROM (SELECT comment_id, unnest(terms) AS term FROM corpus_bags) p
JOIN vocabulary v ON p.term = v.term"""

KEYED_CORPUS_SAMPLE_SQL = f"""
WITH corpus AS ({corpus_queries.COMMENT_POST_CORPUS_SQL})
SELECT comment_id, link_id, created_utc, title, author_flair_text, submission_score, comments_score,
       {_keyed_u_sql(42, 'comment_id')} AS u
FROM corpus WHERE {_keyed_u_sql(42, 'comment_id')} < 0.2"""

KEYED_LABEL_SPLIT_SQL = corpus_queries.BAGS_SQL + f"""
SELECT 'positive' AS head, input_id, labeldjt,
       CASE WHEN {_keyed_u_sql(43, 'input_id')} < 0.5 THEN 'train' ELSE 'test' END AS side
FROM labelled_bags
UNION ALL
SELECT 'negative', input_id, labeldjt,
       CASE WHEN {_keyed_u_sql(44, 'input_id')} < 0.5 THEN 'train' ELSE 'test' END
FROM labelled_bags"""
