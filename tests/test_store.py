import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescope.schema import MONTH_COL
from salescope.sources import store

SCHEMA = "sale_key bigint, v int, MonthStart date"


def frame(spark, rows):
    return spark.createDataFrame([(k, v, dt.date.fromisoformat(m) if m else None) for k, v, m in rows], SCHEMA)


def read(spark, root, table=store.ROWS):
    return sorted(tuple(r) for r in store.read(spark, root, table).select("sale_key", "v").collect())


def test_append_publishes_whole_partitions_and_refuses_existing(spark, scratch):
    store.write(frame(spark, [(1, 1, "2020-01-01"), (2, 1, "2020-02-01"), (3, 1, None)]), scratch, MONTH_COL)
    assert read(spark, scratch) == [(1, 1), (2, 1), (3, 1)]
    assert store.state(spark, scratch).partitions() == [
        "MonthStart=2020-01-01", "MonthStart=2020-02-01", "MonthStart=__HIVE_DEFAULT_PARTITION__"]
    with pytest.raises(store.PublishError):
        store.write(frame(spark, [(4, 1, "2020-02-01")]), scratch, MONTH_COL)
    assert read(spark, scratch) == [(1, 1), (2, 1), (3, 1)]
    store.write(frame(spark, [(4, 1, "2020-02-01")]), scratch, MONTH_COL, mode="add")
    assert read(spark, scratch) == [(1, 1), (2, 1), (3, 1), (4, 1)]


def test_replace_modes(spark, scratch):
    store.write(frame(spark, [(1, 1, "2020-01-01"), (2, 1, "2020-02-01")]), scratch, MONTH_COL)
    store.write(frame(spark, [(5, 2, "2020-02-01")]), scratch, MONTH_COL, mode="replace")
    assert read(spark, scratch) == [(1, 1), (5, 2)]
    store.write(frame(spark, [(7, 3, "2020-05-01")]), scratch, MONTH_COL, mode="replace_all")
    assert read(spark, scratch) == [(7, 3)]
    store.write(frame(spark, []), scratch, MONTH_COL, mode="replace_all")
    assert read(spark, scratch) == []


def test_a_stop_at_any_point_leaves_the_old_state(spark, scratch):
    """The manifest is cut at every length, as a job that stops while writing it may leave it."""
    store.write(frame(spark, [(1, 1, "2020-01-01")]), scratch, MONTH_COL)
    staged = store.stage(frame(spark, [(2, 1, "2020-02-01")]), scratch, by=MONTH_COL)
    assert read(spark, scratch) == [(1, 1)] and len(store.stopped_writes(spark, scratch)) == 1
    whole = store.planned(spark, staged)
    text = store.json.dumps({"tables": whole.tables, "notes": whole.notes})
    for i, length in enumerate([0, 1, len(text) // 2, len(text) - 1]):
        store.write_text(spark, f"{scratch}/log/{whole.version + i:012d}.json", text[:length])
        assert read(spark, scratch) == [(1, 1)]
    store.publish(spark, staged)
    assert read(spark, scratch) == [(1, 1), (2, 1)] and store.stopped_writes(spark, scratch) == []
    store.write_text(spark, f"{scratch}/log/newest", "", overwrite=True)
    assert read(spark, scratch) == [(1, 1), (2, 1)]


def test_two_tables_change_together(spark, scratch):
    store.write(frame(spark, [(1, 1, "2020-01-01"), (2, 2, "2020-01-01")]), scratch, MONTH_COL)
    before = store.state(spark, scratch)
    staged = [store.stage(frame(spark, [(1, 1, "2020-01-01")]), scratch, by=MONTH_COL, mode="replace"),
              store.stage(frame(spark, [(2, 2, None)]), scratch, "quarantine", mode="add")]
    assert read(spark, scratch) == [(1, 1), (2, 2)]
    after = store.publish(spark, *staged, notes={"why": "test"})
    assert (read(spark, scratch), read(spark, scratch, "quarantine")) == ([(1, 1)], [(2, 2)])
    assert store.state(spark, scratch) == after and after.notes == {"why": "test"}
    old = store.read(spark, scratch, at=before)
    store.restore(spark, scratch, before)
    assert read(spark, scratch) == [(1, 1), (2, 2)] and old.count() == 2


def test_schema_grows_and_types_stay(spark, scratch):
    store.write(frame(spark, [(1, 1, "2020-01-01")]), scratch, MONTH_COL)
    store.write(frame(spark, [(2, 1, "2020-02-01")]).withColumn("extra", F.lit("x")), scratch, MONTH_COL)
    rows = store.read(spark, scratch)
    assert sorted((r.sale_key, r.extra) for r in rows.collect()) == [(1, None), (2, "x")]
    with pytest.raises(store.PublishError, match="extra"):
        store.write(frame(spark, [(3, 1, "2020-03-01")]).withColumn("extra", F.lit(1)), scratch, MONTH_COL)


def test_small_writes_merge_in_levels(spark, scratch):
    for i in range(9):
        store.write(frame(spark, [(i, i, "2020-01-01")]), scratch, MONTH_COL, mode="add")
        merged = store.merge_small(spark, scratch, by=MONTH_COL, fan=3)
        while merged:
            store.publish(spark, merged)
            merged = store.merge_small(spark, scratch, by=MONTH_COL, fan=3)
        assert len(store.state(spark, scratch).live()) <= 4
    assert read(spark, scratch) == [(i, i) for i in range(9)] and len(store.state(spark, scratch).live()) == 1


def test_a_set_of_tables_publishes_together(spark, scratch):
    store.write_together(spark, scratch, {"a": frame(spark, [(1, 1, None)]), "b": frame(spark, [(2, 2, None)])}, 2)
    first = store.state(spark, scratch)
    with pytest.raises(Exception):
        store.write_together(spark, scratch, {"a": frame(spark, [(3, 3, None)]),
                                              "b": frame(spark, [(4, 4, None)]).select(F.raise_error("boom"))})
    assert store.state(spark, scratch) == first
    assert read(spark, scratch, "a") == [(1, 1)]


def test_one_partition_is_read_for_its_month(spark, scratch):
    store.write(frame(spark, [(1, 1, "2020-01-01"), (2, 1, "2020-02-01")]), scratch, MONTH_COL)
    store.write(frame(spark, [(3, 1, "2020-03-01")]), scratch, MONTH_COL)
    rows = store.read(spark, scratch).where(F.col(MONTH_COL) == "2020-02-01")
    assert "PartitionFilters: [isnotnull(MonthStart" in rows._jdf.queryExecution().executedPlan().toString()
    assert [r.sale_key for r in rows.collect()] == [2]
    with pytest.raises(FileNotFoundError):
        store.read(spark, scratch, "other")
