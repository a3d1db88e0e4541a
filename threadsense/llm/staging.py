"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadsense.session import fresh_work_dir

#: Spark's own setting for removing a query's shuffle files as soon as it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later reads start from the stored files, so a lost executor costs a re-read,
    not a recomputation of everything before. The shuffle files behind the table
    are of no more use then, and are removed when the write ends.
    """
    conf, path = df.sparkSession.conf, fresh_work_dir(df.sparkSession, name)
    before = conf.get(CLEAN_UP)
    conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
