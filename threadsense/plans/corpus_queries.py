"""Queries over the comment snapshot: de-duplication, corpus, labels and text.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in portable SQL over the tables
(registered as views under their names) and state the expected results independently in
the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsense.functions import text as tx
from threadsense.operators import comments as cm
from threadsense.operators import rates, trends
from threadsense.operators import text as text_ops
from threadsense.sources import tables


def latest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest retrieved version of every comment, with the number of copies seen."""
    return cm.latest_comments(tables.read_comments(spark, data_dir))


LATEST_COMMENTS_SQL = """
SELECT id, link_id, parent_id, author, body, created_utc, retrieved_on, score,
       author_flair_text, forum, controversiality, gilded, edited, distinguished, stickied,
       copies
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS copies,
             row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn
      FROM forum_comments) t
WHERE rn = 1
"""


def comment_post_corpus(spark: SparkSession, data_dir: str, columns: list[str] = cm.CORPUS_COLUMNS) -> DataFrame:
    """Usable latest comments joined to their posts: the analysis corpus."""
    return cm.corpus_from_snapshots(tables.read_comments(spark, data_dir),
                                    tables.read_posts(spark, data_dir), columns=columns)


COMMENT_POST_CORPUS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn
                 FROM forum_comments) t WHERE rn = 1)
SELECT c.id AS comment_id, c.link_id, c.body, c.created_utc, p.title, c.author_flair_text,
       p.score AS submission_score, c.score AS comments_score
FROM latest c JOIN forum_posts p ON replace(c.link_id, 't3_', '') = p.id
WHERE c.body IS NOT NULL AND NOT contains(c.body, '/s') AND NOT starts_with(c.body, '&gt')
"""


def labelled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label row with the latest body of the comment it names."""
    return cm.labelled_comments(tables.read_labels(spark, data_dir),
                                tables.read_comments(spark, data_dir))


LABELLED_COMMENTS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn
                 FROM forum_comments) t WHERE rn = 1)
SELECT l.input_id, l.labeldem, l.labelgop, l.labeldjt, c.body
FROM comment_labels l JOIN latest c ON l.input_id = c.id
"""


def head_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positive and negative one-vs-rest targets of every label row."""
    return cm.head_targets(tables.read_labels(spark, data_dir))


HEAD_TARGETS_SQL = """
SELECT input_id, labeldjt,
       CAST(CASE WHEN labeldjt = 1 THEN 1 ELSE 0 END AS INTEGER) AS label_pos,
       CAST(CASE WHEN labeldjt = -1 THEN 1 ELSE 0 END AS INTEGER) AS label_neg
FROM comment_labels
"""


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far repeated hand labels of a comment agree, per label column."""
    return cm.label_agreement(tables.read_labels(spark, data_dir))


def weekly_rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms per week whose use grew most."""
    return trends.weekly_rising_terms(comment_post_corpus(spark, data_dir, ["created_utc", "body"]))


def daily_comment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, distinct and corpus comment counts per UTC day."""
    comments = tables.read_comments(spark, data_dir)
    corpus = cm.corpus_from_snapshots(comments, tables.read_posts(spark, data_dir), with_body=False)
    return rates.daily_comment_volume(comments, corpus)


DAILY_COMMENT_VOLUME_SQL = f"""
WITH corpus AS ({COMMENT_POST_CORPUS_SQL}),
raw AS (SELECT CAST(make_timestamp(created_utc * 1000000) AS DATE) AS day,
               count(*) AS raw_rows, count(DISTINCT id) AS distinct_ids
        FROM forum_comments GROUP BY 1),
kept AS (SELECT CAST(make_timestamp(created_utc * 1000000) AS DATE) AS day, count(*) AS corpus_rows
         FROM corpus GROUP BY 1)
SELECT raw.day, raw.raw_rows, raw.distinct_ids, coalesce(kept.corpus_rows, 0) AS corpus_rows,
       1 - raw.distinct_ids / raw.raw_rows AS replay_share
FROM raw LEFT JOIN kept ON raw.day = kept.day ORDER BY raw.day
"""


# --- text queries: one row per latest comment id -------------------------------------

def _latest_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    comments = tables.read_comments(spark, data_dir).select("id", "body", "retrieved_on")
    return cm.latest_comments(comments, with_copies=False).select("id", "body")


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies with every run of white space collapsed to one space."""
    return _latest_bodies(spark, data_dir).select("id", tx.normalize_whitespace("body").alias("out"))


def strip_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies without link brackets, link targets and bare URLs."""
    return _latest_bodies(spark, data_dir).select(
        "id", tx.strip_links(tx.normalize_whitespace("body")).alias("out"))


def fold_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased bodies keeping only letters, spaces and six punctuation marks."""
    return _latest_bodies(spark, data_dir).select("id", tx.clean("body").alias("out"))


def tokenize_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and punctuation tokens of each cleaned body."""
    return text_ops.with_tokens(_latest_bodies(spark, data_dir), "body", "tokens").select("id", "tokens")


def parsed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each cleaned body joined by single spaces."""
    toks = text_ops.with_tokens(_latest_bodies(spark, data_dir), "body", "tokens")
    return toks.select("id", tx.parsed_text("tokens").alias("out"))


def _grams(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    bodies = _latest_bodies(spark, data_dir)
    text = bodies.withColumn("gram_text", tx.gram_text(tx.tokenize(tx.clean("body"))))
    return text.select("id", tx.ngrams_from_gram_text("gram_text", n).alias("grams"))


def unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of each body, punctuation removed."""
    return _grams(spark, data_dir, 1)


def bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent word pairs of each body, never across punctuation."""
    return _grams(spark, data_dir, 2)


def trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent word triples of each body, never across punctuation."""
    return _grams(spark, data_dir, 3)


def sanitize_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaner: parsed text and space-joined 1-, 2- and 3-gram strings."""
    return text_ops.sanitize(_latest_bodies(spark, data_dir), "body").drop("body")


def term_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term bag (1-, 2- then 3-grams) of each body."""
    return text_ops.with_term_bag(_latest_bodies(spark, data_dir), "body", "terms")


# The cleaner in portable SQL (RE2 regular expressions), one CTE per step. An upper-case
# sigma that ends a word is written as the final form before lower-casing, because not
# every engine's lower() applies that rule.
_PUNCT_LIST = "(',', '.', '!', '?', ':', ';')"
CLEANER_STEPS_SQL = r"""
WITH latest AS (
  SELECT id, body FROM (SELECT id, body,
                   row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) AS rn
                 FROM forum_comments) t WHERE rn = 1),
ws AS (SELECT id, regexp_replace(body, '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g') AS ws FROM latest),
links AS (SELECT id, regexp_replace(regexp_replace(regexp_replace(ws, '[\[\]]', '', 'g'),
                 '\(http[^)]*\)', '', 'g'), 'http[^ ]* ', ' ', 'g') AS links FROM ws),
folded AS (SELECT id, regexp_replace(lower(regexp_replace(links, '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')),
                 '[^\p{L},.!?:; ]', '', 'g') AS folded FROM links),
toks AS (SELECT id, folded, regexp_extract_all(folded, '\p{L}+|[,.!?:;]') AS tokens FROM folded),
grams AS (
  SELECT id, tokens,
    list_filter(tokens, lambda t: t NOT IN """ + _PUNCT_LIST + r""") AS g1,
    list_filter(list_transform(tokens, lambda t, i:
        CASE WHEN t NOT IN """ + _PUNCT_LIST + r""" AND tokens[i + 1] NOT IN """ + _PUNCT_LIST + r"""
             THEN t || '_' || tokens[i + 1] END), lambda g: g IS NOT NULL) AS g2,
    list_filter(list_transform(tokens, lambda t, i:
        CASE WHEN t NOT IN """ + _PUNCT_LIST + r""" AND tokens[i + 1] NOT IN """ + _PUNCT_LIST + r"""
                  AND tokens[i + 2] NOT IN """ + _PUNCT_LIST + r"""
             THEN t || '_' || tokens[i + 1] || '_' || tokens[i + 2] END), lambda g: g IS NOT NULL) AS g3
  FROM toks)
"""

NORMALIZE_WHITESPACE_SQL = CLEANER_STEPS_SQL + "SELECT id, ws AS out FROM ws"
STRIP_LINKS_SQL = CLEANER_STEPS_SQL + "SELECT id, links AS out FROM links"
FOLD_CHARACTERS_SQL = CLEANER_STEPS_SQL + "SELECT id, folded AS out FROM folded"
TOKENIZE_BODIES_SQL = CLEANER_STEPS_SQL + "SELECT id, tokens FROM toks"
PARSED_TEXT_SQL = CLEANER_STEPS_SQL + "SELECT id, array_to_string(tokens, ' ') AS out FROM toks"
UNIGRAMS_SQL = CLEANER_STEPS_SQL + "SELECT id, g1 AS grams FROM grams"
BIGRAMS_SQL = CLEANER_STEPS_SQL + "SELECT id, g2 AS grams FROM grams"
TRIGRAMS_SQL = CLEANER_STEPS_SQL + "SELECT id, g3 AS grams FROM grams"
SANITIZE_BODIES_SQL = CLEANER_STEPS_SQL + """
SELECT id, array_to_string(tokens, ' ') AS parsed_text, array_to_string(g1, ' ') AS unigrams,
       array_to_string(g2, ' ') AS bigrams, array_to_string(g3, ' ') AS trigrams FROM grams"""
TERM_BAGS_SQL = CLEANER_STEPS_SQL + """
SELECT id, CASE WHEN tokens IS NULL THEN NULL ELSE list_concat(
         CASE WHEN len(g1) = 0 THEN [''] ELSE g1 END,
         CASE WHEN len(g2) = 0 THEN [''] ELSE g2 END,
         CASE WHEN len(g3) = 0 THEN [''] ELSE g3 END) END AS terms
FROM grams"""

# Term bags of every latest comment, as a CTE list that later SQL can extend.
BAGS_SQL = CLEANER_STEPS_SQL + """,
bags AS (
  SELECT id, CASE WHEN tokens IS NULL THEN NULL ELSE list_concat(
           CASE WHEN len(g1) = 0 THEN [''] ELSE g1 END,
           CASE WHEN len(g2) = 0 THEN [''] ELSE g2 END,
           CASE WHEN len(g3) = 0 THEN [''] ELSE g3 END) END AS terms
  FROM grams),
corpus AS (""" + COMMENT_POST_CORPUS_SQL + """),
labelled_bags AS (
  SELECT l.input_id, l.labeldem, l.labelgop, l.labeldjt, b.terms, row_number() OVER () AS rid
  FROM comment_labels l JOIN bags b ON l.input_id = b.id WHERE b.terms IS NOT NULL),
vocabulary AS (
  SELECT term, count(*) AS doc_freq
  FROM (SELECT rid, unnest(list_distinct(terms)) AS term FROM labelled_bags) t
  GROUP BY term HAVING count(*) >= 10),
corpus_bags AS (SELECT c.comment_id, b.terms FROM corpus c JOIN bags b ON c.comment_id = b.id)
"""
