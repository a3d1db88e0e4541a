"""Run the whole sentiment study on a data folder from the command line.

usage: python -m threadsense DATA_DIR [--master MASTER] [--work FOLDER] [--source TABLE=PATH ...]

The stage tables, model bundle and CSV reports are written under the work folder,
which a later run reuses as far as its inputs are unchanged; without one, under a
new folder in ``spark.checkpoint.dir``. ``--source`` reads a table from elsewhere,
such as ``--source forum_comments=/dumps/comments.json.bz2``. One row per stage,
with its row count and path, is printed at the end.
"""

from __future__ import annotations

import argparse

from threadsense.plans import study
from threadsense.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="threadsense", description="Run the sentiment study on a data folder.")
    parser.add_argument("data_dir", help="folder holding forum_comments, forum_posts, comment_labels, region_names")
    parser.add_argument("--master", default=None, help="Spark master; omit when launched by spark-submit")
    parser.add_argument("--work", default=None, help="folder that keeps the stages for later runs")
    parser.add_argument("--source", action="append", default=[], metavar="TABLE=PATH", help="read this table from another path")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    sources = dict(item.split("=", 1) for item in args.source)
    study.sentiment_study(spark, args.data_dir, args.work, sources).show(truncate=False)


if __name__ == "__main__":
    main()
