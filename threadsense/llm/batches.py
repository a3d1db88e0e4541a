"""Run a Python function over a table in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20


def small_batches(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about a megabyte in each; a longer value stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def map_batches(df: DataFrame, column: str, function: Callable[[pa.RecordBatch], dict | None], schema: str) -> DataFrame:
    """Apply ``function`` to small batches of ``df``; it returns the columns named in ``schema``, or None for no rows."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches):
        for batch in small_batches(batches, column):
            columns = function(batch)
            if columns is not None:
                yield pa.RecordBatch.from_arrays([_array(columns[n]) for n in names], names=names)

    return df.mapInArrow(run, schema)


def _array(values):
    return values if isinstance(values, pa.Array) else pa.array(values)


def keep_rows(df: DataFrame, text_column: str, test: Callable[[list[bytes]], Iterable[bool]]) -> DataFrame:
    """The rows of ``df`` whose texts pass ``test``, with all their columns. A null text counts as empty."""
    def run(batches):
        for batch in small_batches(batches, text_column):
            texts = [x or b"" for x in batch.column(text_column).cast(pa.binary()).to_pylist()]
            yield batch.filter(pa.array(list(test(texts)), pa.bool_()))

    return df.mapInArrow(run, df.schema)
