"""Parquet tables that change as a whole, on any file system that Spark writes to.

A store is a folder with one or more tables. Every write goes to a fresh folder
``data/<table>/write=<token>/`` and stays invisible until a *manifest*, one small file under
``log/``, names the folders that are live in each table. The newest complete manifest is the
state of the store, so several tables change together or not at all, readers see the old or
the new state and nothing between, and a job that stops leaves at most folders that no
manifest names. Nothing is renamed or removed: folders that are no longer live stay for running
readers, until a retention job clears them. One job at a time may write to a store.

The manifest also keeps each table's schema, which grows when a write brings new columns
(older rows read as null), and ``notes`` that hold for this one state.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.session import new_token

ROWS = "rows"
WRITE_COL = "write"


class PublishError(RuntimeError):
    """A write could not be published as a whole."""


# --------------------------------------------------------------------------- small files

def _open(spark: SparkSession, path: str):
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(conf), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _open(spark, path)
    return bool(fs.exists(where))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none when it does not exist."""
    fs, where = _open(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write a small text file; without ``overwrite`` it must not exist."""
    fs, where = _open(spark, path)
    out = fs.create(where, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, where = _open(spark, path)
    stream = fs.open(where)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


# --------------------------------------------------------------------------- manifests

@dataclass
class State:
    """One version of a store: per table its ``schema`` (as JSON) and ``live`` folders."""

    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def live(self, table: str = ROWS) -> list[str]:
        return self.tables.get(table, {}).get("live", [])

    def partitions(self, table: str = ROWS) -> list[str]:
        """The partitions that hold rows, such as ``MonthStart=2024-06-01``."""
        return sorted({partition(leaf) for leaf in self.live(table)})


def partition(leaf: str) -> str:
    """``write=.../MonthStart=2024-06-01`` -> ``MonthStart=2024-06-01``."""
    return leaf.partition("/")[2]


def partition_value(name: str) -> str | None:
    """``MonthStart=2024-06-01`` -> ``'2024-06-01'``; the null partition -> None."""
    value = name.split("=", 1)[1]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value


def _manifest(root: str, version: int) -> str:
    return f"{root}/log/{version:012d}.json"


def _parsed(spark: SparkSession, root: str, version: int) -> State | None:
    """A manifest, or None while it is incomplete."""
    try:
        return State(version, **json.loads(read_text(spark, _manifest(root, version))))
    except json.JSONDecodeError:
        return None


def _newest(spark: SparkSession, root: str) -> tuple[State, int]:
    """The newest complete state, and the first version number that is free.

    ``log/newest`` says where to begin, so that the search does not grow with the history.
    """
    try:
        version = int(read_text(spark, f"{root}/log/newest")) if exists(spark, f"{root}/log/newest") else 0
    except ValueError:
        version = 0
    found = (_parsed(spark, root, version) if version else None) or State()
    version = found.version + 1
    while exists(spark, _manifest(root, version)):
        found = _parsed(spark, root, version) or found
        version += 1
    return found, version


def state(spark: SparkSession, root: str) -> State:
    """The newest published state; an empty one for a new store."""
    return _newest(spark, root)[0]


# --------------------------------------------------------------------------- reading and writing

def read(spark: SparkSession, root: str, table: str = ROWS, default: T.StructType | None = None,
         at: State | None = None, with_write: bool = False) -> DataFrame:
    """A table's rows in the newest state, or in the state ``at``.

    ``default`` is the schema of a table that was never written. ``with_write`` adds the column
    ``write``, which tells the write that each row came from.
    """
    at = at or state(spark, root)
    if table not in at.tables and default is None:
        raise FileNotFoundError(f"no table {table} was published under {root}")
    schema = T.StructType.fromJson(at.tables[table]["schema"]) if table in at.tables else default
    full = T.StructType([*schema.fields, T.StructField(WRITE_COL, T.StringType())])
    base = f"{root}/data/{table}"
    rows = (spark.read.schema(full).option("basePath", base).parquet(*[f"{base}/{leaf}" for leaf in at.live(table)])
            if at.live(table) else spark.createDataFrame([], full))
    return rows.select(*[F.col(f"`{c}`") for c in (full if with_write else schema).names])


@dataclass
class Staged:
    """Audited rows of one write that no manifest names yet."""

    root: str
    table: str
    rows: int
    leaves: list[str]
    schema: T.StructType
    mode: str
    drop: list[str]


def stage(df: DataFrame, root: str, table: str = ROWS, by: list[str] | str = (), mode: str = "append",
          drop: list[str] = (), sort_within: list[str] | None = None, options: dict[str, str] | None = None,
          rebalance: bool = True, level: int = 0) -> Staged:
    """Write rows, partitioned ``by`` columns, without showing them to readers.

    ``mode`` says what publishing does with the table: ``append`` adds partitions and refuses those
    that hold rows, ``add`` also adds to them, ``replace`` puts the new partitions in place of
    theirs, ``replace_all`` leaves the new rows alone. Live folders in ``drop`` go as well.

    With ``rebalance``, adaptive execution gives each partition files of a sensible size. The rows
    are counted while they are written and again in the files.
    """
    spark, by = df.sparkSession, [by] if isinstance(by, str) else list(by)
    write = f"{WRITE_COL}={new_token()}-{level}"
    folder = f"{root}/data/{table}/{write}"
    counted = Observation(write)
    rows = (df.hint("rebalance", *by) if rebalance else df).observe(counted, F.count(F.lit(1)).alias("rows"))
    if sort_within:
        rows = rows.sortWithinPartitions(*by, *sort_within)
    rows.write.mode("errorifexists").options(**(options or {})).partitionBy(*by).parquet(folder)
    expected = int(counted.get["rows"])
    found = spark.read.schema(df.schema).parquet(folder).count() if expected else 0
    if found != expected:
        raise PublishError(f"{folder} holds {found} rows, expected {expected}")
    leaves = [write] if expected else []
    for _ in by:
        leaves = [f"{leaf}/{name}" for leaf in leaves for name in child_names(spark, f"{root}/data/{table}/{leaf}")
                  if "=" in name]
    schema = T.StructType([f for f in df.schema if f.name not in by] + [df.schema[c] for c in by])
    return Staged(root, table, expected, leaves, schema, mode, list(drop))


def _grown(old: dict | None, new: T.StructType) -> T.StructType:
    """The stored columns, then the new ones; a column keeps its type."""
    kept = {f.name: f for f in (T.StructType.fromJson(old) if old else [])}
    for f in new:
        if kept.setdefault(f.name, f).dataType != f.dataType:
            raise PublishError(f"column {f.name} is {kept[f.name].dataType}, not {f.dataType}")
    return T.StructType([T.StructField(f.name, f.dataType) for f in kept.values()])


def planned(spark: SparkSession, *writes: Staged, notes: dict | None = None) -> State:
    """The state that publishing these writes to one store would give; for checks before they show."""
    now, version = _newest(spark, writes[0].root)
    tables = dict(now.tables)
    for write in writes:
        old = tables.get(write.table, {"schema": None, "live": []})
        fresh = {partition(leaf) for leaf in write.leaves}
        if write.mode == "append" and fresh & {partition(leaf) for leaf in old["live"]}:
            raise PublishError(f"partitions of {write.root} already hold rows: {sorted(fresh)}")
        kept = [] if write.mode == "replace_all" else [
            leaf for leaf in old["live"]
            if leaf not in write.drop and not (write.mode == "replace" and partition(leaf) in fresh)]
        schema = _grown(None if write.mode == "replace_all" else old["schema"], write.schema)
        tables[write.table] = {"schema": schema.jsonValue(), "live": kept + write.leaves}
    return State(version, tables, notes or {})


def publish(spark: SparkSession, *writes: Staged, notes: dict | None = None) -> State:
    """Make writes to one store visible, all at once."""
    return _commit(spark, writes[0].root, planned(spark, *writes, notes=notes))


def restore(spark: SparkSession, root: str, old: State) -> State:
    """Go back to an earlier state, as a new version."""
    return _commit(spark, root, State(_newest(spark, root)[1], old.tables, old.notes))


def _commit(spark: SparkSession, root: str, new: State) -> State:
    write_text(spark, _manifest(root, new.version), json.dumps({"tables": new.tables, "notes": new.notes}))
    write_text(spark, f"{root}/log/newest", str(new.version), overwrite=True)
    return new


def write(df: DataFrame, root: str, by: list[str] | str = (), mode: str = "append", table: str = ROWS, **how) -> Staged:
    """Stage and publish in one call."""
    staged = stage(df, root, table, by, mode, **how)
    publish(df.sparkSession, staged)
    return staged


def write_together(spark: SparkSession, root: str, frames: dict[str, DataFrame], parallel: int = 1,
                   notes: dict | None = None) -> dict[str, int]:
    """Write several tables anew and publish them as one; return their row counts.

    If any of them fails, readers keep all the old ones. ``parallel`` tables are written at a time.
    """
    with ThreadPoolExecutor(parallel) as pool:
        staged = list(pool.map(lambda name: stage(frames[name], root, name, mode="replace_all", rebalance=False), frames))
    publish(spark, *staged, notes=notes)
    return {s.table: s.rows for s in staged}


def merge_small(spark: SparkSession, root: str, table: str = ROWS, by: list[str] | str = (), fan: int = 8,
                **how) -> Staged | None:
    """Stage one write in place of ``fan`` or more small ones in a partition; None if there are too few.

    A merged write is one level above its parts and only merges with others of that level, so a row
    is rewritten as often as the logarithm of the number of writes.
    """
    now = state(spark, root)
    groups: dict[tuple, list[str]] = {}
    for leaf in now.live(table):
        groups.setdefault((int(leaf.split("/")[0].rsplit("-", 1)[1]), partition(leaf)), []).append(leaf)
    full = {key: leaves for key, leaves in groups.items() if len(leaves) >= fan}
    if not full:
        return None
    level = min(full)[0]
    leaves = [leaf for (at, _), group in full.items() if at == level for leaf in group]
    part = State(now.version, {table: {**now.tables[table], "live": leaves}})
    return stage(read(spark, root, table, at=part), root, table, by, mode="add", drop=leaves, level=level + 1, **how)


def stopped_writes(spark: SparkSession, root: str) -> list[str]:
    """Folders written after the last publish, left by a job that stopped before its own."""
    last = max((leaf.split("/")[0] for t in state(spark, root).tables.values() for leaf in t["live"]), default="")
    return [f"{table}/{name}" for table in child_names(spark, f"{root}/data")
            for name in child_names(spark, f"{root}/data/{table}") if name > last]
