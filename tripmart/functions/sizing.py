"""Size-checked broadcast: broadcast a join side only when its row count is proven small.

Dimension tables built from fixed rules (calendar, clock, code lists) are small by
construction and are broadcast directly by their builders' callers. Tables that come from
input data (the zone lookup, the delivery manifest) are counted first, reading at most
``max_rows + 1`` rows; above the bound the plain DataFrame is returned and Spark chooses
the join strategy (adaptive execution can still switch to a broadcast at run time).

A check is remembered for the exact input files it read (path, length and modification
time) and the same plan, so repeated queries over unchanged files do not count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_proven: dict[tuple, bool] = {}
_collected: dict[tuple, list] = {}


def file_versions(df: DataFrame) -> tuple | None:
    """(path, length, modification time) of every input file, or None if not file-based."""
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    versions = []
    for f in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        versions.append((f, status.getLen(), status.getModificationTime()))
    return tuple(versions)


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    versions = file_versions(df)
    key = (df.semanticHash(), versions, max_rows) if versions is not None else None
    if key is not None and key in _proven:
        return _proven[key]
    result = df.limit(max_rows + 1).count() <= max_rows
    if key is not None:
        _proven[key] = result
    return result


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def collect_if_small(df: DataFrame, max_rows: int) -> list | None:
    """``df``'s rows when it holds at most ``max_rows`` of them, else None.

    Reads at most ``max_rows + 1`` rows. Like the row-count check, the result is remembered
    for the exact input files and plan, so a small lookup derived from stored files is
    computed once per application while its files stay unchanged.
    """
    versions = file_versions(df)
    key = (df.semanticHash(), versions, max_rows) if versions is not None else None
    if key is not None and key in _collected:
        return _collected[key]
    rows = df.limit(max_rows + 1).collect()
    result = rows if len(rows) <= max_rows else None
    if key is not None:
        _collected[key] = result
    return result
