"""Joins against dimension tables, broadcasting only a side of proven size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000

# Row counts of plans over immutable inputs, keyed by the plan's semantic hash and
# the files it reads (name, size, modification time).
_PROVEN: dict[tuple, int] = {}


def _file_key(df: DataFrame) -> tuple | None:
    """Identity of a plan and the files it reads, or None when it reads no files."""
    try:
        files = df.inputFiles()
    except Exception:
        return None
    if not files:
        return None
    jvm = df.sparkSession.sparkContext._jvm
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    out = []
    for f in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        out.append((f, status.getLen(), status.getModificationTime()))
    return (df.semanticHash(), tuple(out))


def bounded_rows(df: DataFrame, limit: int) -> int:
    """Row count of ``df``, counting at most ``limit + 1`` rows.

    For a plan over files the count is remembered per plan and file identity,
    so repeated jobs over the same immutable inputs do not count again.
    """
    key = _file_key(df) if df.sparkSession.sparkContext else None
    if key is not None and (key, limit) in _PROVEN:
        return _PROVEN[(key, limit)]
    n = df.limit(limit + 1).count()
    if key is not None:
        _PROVEN[(key, limit)] = n
    return n


def bounded_broadcast(dim: DataFrame, proof: DataFrame | None = None,
                      limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast when it provably holds at most ``limit`` rows.

    ``proof`` is a frame with at least as many rows as ``dim`` (the raw input
    it was cleaned from). Beyond the limit the join is left to the planner: a
    shuffle join, with adaptive execution splitting skewed keys.
    """
    probe = proof if proof is not None else dim
    if bounded_rows(probe, limit) <= limit:
        return F.broadcast(dim)
    return dim
