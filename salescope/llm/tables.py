"""Working tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.session import work_dir


#: Rows of ids and hashes that are sent whole to every task, some 30 MB.
SMALL_ROWS = 250_000
BATCH_ROWS, TEXT_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: an executor lost later costs a reread, not a recomputation,
    and every later use sees the same rows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_keys(df: DataFrame, name: str) -> DataFrame:
    """Write a table of ids and hashes as ``written`` does, and join it by shuffling both sides.

    Spark would otherwise send a side that it takes for small whole through its driver, and it takes
    compressed files, and arrays before they are exploded, for far smaller than their rows.
    """
    return written(df, name).hint("merge")


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Send whole texts to Python a thousand rows at a time, unless the session asks for fewer.

    Spark holds a batch several times over outside its heap, and its default of 10,000 rows is meant
    for rows of numbers. The setting stays in the session, since Spark reads it when the plan runs.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS)) <= TEXT_ROWS:
        conf.set(BATCH_ROWS, str(TEXT_ROWS))
    return docs


def small_or_hashed(keys: DataFrame) -> DataFrame:
    """Mark the key side of a join with texts: sent to every task if a count proves it small.

    Beyond ``SMALL_ROWS`` both sides are shuffled, and the texts need no sorting.
    """
    rows = keys.limit(SMALL_ROWS + 1).count()
    return F.broadcast(keys) if rows <= SMALL_ROWS else keys.hint("shuffle_hash")


def whole_text(text: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))
