"""What several corpus operators share: word rules, Arrow loops and stored intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.sources.warehouse import scratch_dir

#: Words are runs of anything but space and the control characters 9 to 13.
SPACES = b" \t\n\r\x0b\x0c"
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_FOLD = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))

#: Makes Spark delete a query's shuffle files when it ends, not when the driver happens to collect its garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) words of a text as UTF-8; none for a missing text."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """As ``words``, with ASCII punctuation read as spaces, so that it never hides a match."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_FOLD).split()


def shingle_hashes(tokens: list[bytes], size: int) -> np.ndarray:
    """One 64-bit hash per run of ``size`` words; a shorter text is a single shingle.

    The values hold within one process only.
    """
    if not tokens:
        return np.zeros(0, np.uint64)
    h, size = np.fromiter(map(hash, tokens), np.int64, len(tokens)).view(np.uint64), min(size, len(tokens))
    out = np.zeros(len(h) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[i : i + len(out)]
        out ^= out >> np.uint64(29)
    return out


def written(df: DataFrame, label: str, **options: str) -> str:
    """Write an intermediate table to a new folder in the cluster's shared one; returns its path."""
    path, conf = scratch_dir(df.sparkSession, label), df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return path


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    Later steps then neither compute it again nor depend on the executors that
    made it.  The folder is new for each call and stays until the
    ``tillroll-scratch`` folder is emptied between applications.  ``options``
    are those of Spark's Parquet writer.
    """
    return df.sparkSession.read.schema(df.schema).parquet(written(df, label, **options))


def column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def per_row(df: DataFrame, columns: list[str], schema: str, make: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """One output row per input row, computed in Python over Arrow batches.

    ``make`` runs once per task and returns the function of one row's values,
    so that a task loads its tokenizer or patterns once.  The first of
    ``columns`` is passed on unread in front of what the function returns.
    """
    first = f"{columns[0]} {column_type(df, columns[0])}"
    target = df.sparkSession.createDataFrame([], f"{first}, {schema}").schema
    names = target.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        row, types = make(), to_arrow_schema(target)
        for batch in batches:
            values = list(zip(*map(row, *(batch.column(i).to_pylist() for i in range(1, len(columns))))))
            out = [pa.array(v, types.field(i + 1).type) for i, v in enumerate(values)]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *out], names=names)

    return df.select(*columns).mapInArrow(run, target)
