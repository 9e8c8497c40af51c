"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold, from its id alone."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)).cast("int")


def sample_ids(rows: DataFrame, size: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``size`` rows, those with the smallest hashes of their ids."""
    return rows.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(size)
