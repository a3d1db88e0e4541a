"""threadsense: sentiment analytics over threaded forum comments, built on Spark.

The library turns raw comment, post and label snapshots into an analysis
corpus, cleans comment text into punctuation-aware n-grams with built-in
Spark expressions, trains two independent logistic-regression heads
(positive and negative) with MLlib, scores the corpus and reports sentiment
rates by day, weekday, region, score and post title. A raw JSON comment feed
can be parsed, merged into the snapshot and processed continuously with
Structured Streaming.

Subpackages:

* ``functions`` - column expressions: the text cleaner, keys, dates, hashing.
* ``sources``   - declared schemas, table readers, stage tables, CSV reports,
  feed-line parsing.
* ``operators`` - DataFrame-to-DataFrame steps: corpus building, sampling,
  flags, rate reports, vocabulary, classifier heads, metrics.
* ``plans``     - end-to-end jobs over a data folder (ingest, train, score,
  the whole study) and one function per named query.
* ``streaming`` - Structured Streaming jobs over the comment feed.
"""

__version__ = "0.1.0"
