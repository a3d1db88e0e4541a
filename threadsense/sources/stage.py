"""Versioned stage folders: write once, commit with Spark's success marker, never delete.

A stage path holds version sub-folders ``v-<millis>-<id>``. A version is
complete exactly when Spark's committer wrote its ``_SUCCESS`` marker, which
happens only after every data file is in place; readers only ever open the
newest complete version, so a job stopped mid-write leaves the previous
version readable and its half-written folder is simply ignored. Rebuilding
writes a new version beside the old ones instead of removing anything.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadsense.session import fresh_work_dir

VERSION_PREFIX = "v-"
SUCCESS = "_SUCCESS"
SCHEMA_FILE = "_schema.json"  # Spark skips such names when it reads a folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath) if st.isDirectory())


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short name for the files under ``path``: it changes when one is added, removed or written again."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(F.count("*"), F.sum("length"), F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()
    return combined(path, *map(str, row))


def combined(*names: str) -> str:
    """One short name for what a stage was built from."""
    return hashlib.sha256("\n".join(names).encode()).hexdigest()[:16]


def new_version_name() -> str:
    return f"{VERSION_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, path: str, marker: str = SUCCESS) -> list[str]:
    """Complete version folders under ``path``, newest first."""
    names = [n for n in subfolders(spark, path) if n.startswith(VERSION_PREFIX)]
    done = [n for n in names if exists(spark, f"{path}/{n}/{marker}")]
    return [f"{path}/{n}" for n in sorted(done, reverse=True)]


def latest_version(spark: SparkSession, path: str, marker: str = SUCCESS) -> str | None:
    found = complete_versions(spark, path, marker)
    return found[0] if found else None


def write_version(df: DataFrame, path: str, fmt: str = "parquet", replace: bool = True,
                  partition_by: list[str] | None = None, **options) -> str:
    """Write ``df`` as a new version of ``path`` and return the version folder.

    With ``replace=False`` an existing complete version makes this fail.
    """
    spark = df.sparkSession
    if not replace and latest_version(spark, path) is not None:
        raise FileExistsError(f"{path} already holds a complete version; pass replace=True")
    target = f"{path}/{new_version_name()}"
    writer = df.write.format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.mode("errorifexists").save(target)
    return target


def read_latest(spark: SparkSession, path: str, fmt: str = "parquet",
                schema: StructType | None = None, **options) -> DataFrame:
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version under {path}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version)


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                fmt: str = "parquet", partition_by: list[str] | None = None) -> tuple[DataFrame, bool]:
    """Reuse the newest complete version of a stage, or build and store it.

    Returns the stored table (always read back from storage, which also cuts
    the lineage of what built it) and whether it was reused.
    """
    reused = latest_version(spark, path) is not None
    if not reused:
        df = build()
        # Written first, so that every complete version has it: with its schema stated, an empty stage can be read as well.
        _write_text(spark, f"{path}/{SCHEMA_FILE}", df.schema.json())
        write_version(df, path, fmt, partition_by=partition_by)
    known = _read_text(spark, f"{path}/{SCHEMA_FILE}")
    return read_latest(spark, path, fmt, StructType.fromJson(json.loads(known)) if known else None), reused


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new work folder and read it back, so that later steps start from its files."""
    return materialize(df.sparkSession, fresh_work_dir(df.sparkSession, name), lambda: df)[0]
