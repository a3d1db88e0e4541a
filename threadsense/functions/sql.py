"""SQL access: the forum tables as views and the study's functions as SQL functions.

The functions are SQL-bodied temporary functions built from the same built-in
expressions as the DataFrame API, so SQL users get the same results with no
Python in the query:

* ``sanitize(body)``          - the term bag (1-, 2- and 3-grams) of a raw body.
* ``clean_text(body)``        - the cleaned text: parsed tokens joined by spaces.
* ``check_state(flair)``      - true when the flair is exactly a state or DC name.
* ``positive_flag(p)``        - 1 when p > 0.2, else 0.
* ``negative_flag(p)``        - 1 when p > 0.25, else 0.
* ``post_key(link_id)``       - the link id with every ``t3_`` removed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from threadsense.functions.text import BARE_URL, BRACKET, LINK_TARGET, NOISE, SPACE, TOKEN, ngram_pattern
from threadsense.operators.flags import NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD
from threadsense.sources import tables

# The 50 states and the District of Columbia, as the flair check accepts them.
US_STATES = [
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado", "Connecticut", "Delaware",
    "District of Columbia", "Florida", "Georgia", "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa",
    "Kansas", "Kentucky", "Louisiana", "Maine", "Maryland", "Massachusetts", "Michigan", "Minnesota",
    "Mississippi", "Missouri", "Montana", "Nebraska", "Nevada", "New Hampshire", "New Jersey",
    "New Mexico", "New York", "North Carolina", "North Dakota", "Ohio", "Oklahoma", "Oregon",
    "Pennsylvania", "Rhode Island", "South Carolina", "South Dakota", "Tennessee", "Texas", "Utah",
    "Vermont", "Virginia", "Washington", "West Virginia", "Wisconsin", "Wyoming",
]


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _tokens_sql(arg: str) -> str:
    cleaned = (f"regexp_replace(lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
               f"{arg}, {_sql_string(SPACE)}, ' '), {_sql_string(BRACKET)}, ''), {_sql_string(LINK_TARGET)}, ''), "
               f"{_sql_string(BARE_URL)}, ' ')), {_sql_string(NOISE)}, '')")
    return f"regexp_extract_all({cleaned}, {_sql_string(TOKEN)}, 0)"


def _grams_sql(gram_text: str, n: int) -> str:
    return f"regexp_extract_all({gram_text}, {_sql_string(ngram_pattern(n))}, 1)"


def register_functions(spark: SparkSession) -> None:
    """Create the study's temporary SQL functions in this session."""
    tok = _tokens_sql("body")
    pad = "CASE WHEN size({g}) = 0 THEN array('') ELSE {g} END"
    # The gram text is bound once to the lambda variable ``gt``; writing the
    # tokenizer into each n-gram expression would run it once per use.
    grams = "concat(" + ", ".join(pad.format(g=_grams_sql("gt", n)) for n in (1, 2, 3)) + ")"
    bag = f"transform(array(array_join({tok}, '_')), gt -> {grams})[0]"
    states = ", ".join(_sql_string(s) for s in US_STATES)
    statements = [
        f"CREATE OR REPLACE TEMPORARY FUNCTION sanitize(body STRING) RETURNS ARRAY<STRING> RETURN {bag}",
        f"CREATE OR REPLACE TEMPORARY FUNCTION clean_text(body STRING) RETURNS STRING "
        f"RETURN array_join({tok}, ' ')",
        f"CREATE OR REPLACE TEMPORARY FUNCTION check_state(flair STRING) RETURNS BOOLEAN "
        f"RETURN coalesce(flair IN ({states}), false)",
        f"CREATE OR REPLACE TEMPORARY FUNCTION positive_flag(p DOUBLE) RETURNS INT "
        f"RETURN CASE WHEN p > {POSITIVE_THRESHOLD} THEN 1 ELSE 0 END",
        f"CREATE OR REPLACE TEMPORARY FUNCTION negative_flag(p DOUBLE) RETURNS INT "
        f"RETURN CASE WHEN p > {NEGATIVE_THRESHOLD} THEN 1 ELSE 0 END",
        "CREATE OR REPLACE TEMPORARY FUNCTION post_key(link_id STRING) RETURNS STRING "
        "RETURN replace(link_id, 't3_', '')",
    ]
    for stmt in statements:
        spark.sql(stmt)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Expose the forum tables (declared schemas) as temporary views under their names."""
    for name in tables.SCHEMAS:
        tables.read_table(spark, data_dir, name).createOrReplaceTempView(name)


def register_sql(spark: SparkSession, data_dir: str) -> None:
    register_views(spark, data_dir)
    register_functions(spark)


# A corpus query written purely in SQL against the views and functions.
CORPUS_TERMS_SQL = """
WITH latest AS (
  SELECT id, max_by(struct(link_id, body, created_utc, author_flair_text, score), retrieved_on) AS c
  FROM forum_comments GROUP BY id)
SELECT l.id AS comment_id, p.title, l.c.author_flair_text AS flair,
       check_state(l.c.author_flair_text) AS is_state,
       clean_text(l.c.body) AS cleaned, sanitize(l.c.body) AS terms
FROM latest l JOIN forum_posts p ON post_key(l.c.link_id) = p.id
WHERE l.c.body IS NOT NULL AND NOT contains(l.c.body, '/s') AND NOT startswith(l.c.body, '&gt')
"""


def sql_functions(spark: SparkSession, data_dir: str):
    """Register views and functions, then run a corpus query written in SQL."""
    register_sql(spark, data_dir)
    return spark.sql(CORPUS_TERMS_SQL)
