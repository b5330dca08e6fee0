"""A batch job that stops anywhere can be run again, and leaves each alert, moved row and export line once."""

from datetime import datetime, timedelta, timezone

import pytest

from skyfence.plans import status, store
from skyfence.plans.sweeps import sweep_store
from skyfence.schemas import TABLE_SCHEMAS

NOON = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
WRITES = ["append_run", "write_version", "commit", "is_complete"]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    """One drone flies through a zone 12 times, so that two of its rows are archived."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = {
        "position_reports": [(1, NOON + timedelta(minutes=m), 10.0, 10.0, 1, NOON) for m in range(12)],
        "retained_locations": [],
        "drone_deadlines": [],
        "exclusion_zones": [("Here", "POINT(10 10)", 100)],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def counts(spark, store_dir):
    added = {name: store.store.added_rows(spark, store_dir, name).count() for name in ("incursions", "archive", "quarantine")}
    lines = {f"{name} lines": spark.read.text(f"{store_dir}/export/{name}").count() for name in ("incursions", "archive")}
    held = store.store.current_tables(spark, store_dir)
    return added | lines | {name: spark.read.parquet(held[name]).count() for name in ("hot", "deadlines")}


WHOLE = {"incursions": 12, "archive": 2, "quarantine": 0, "incursions lines": 12, "archive lines": 2, "hot": 10, "deadlines": 1}


@pytest.mark.parametrize("run_id", ["r1", None])
@pytest.mark.parametrize("call", range(7))
def test_rerun_after_a_stop(spark, monkeypatch, tables_dir, tmp_path, call, run_id):
    store_dir, calls = str(tmp_path), []
    for name in WRITES:

        def stop_after(*args, write=getattr(store.store, name), **kwargs):
            done = write(*args, **kwargs)
            calls.append(done)
            if len(calls) == call + 1:
                raise OSError("stopped")
            return done

        monkeypatch.setattr(store.store, name, stop_after)
    with pytest.raises(OSError, match="stopped"):
        store.run_report_batch(spark, tables_dir, store_dir, run_id)
    monkeypatch.undo()
    first = store.run_report_batch(spark, tables_dir, store_dir, run_id)
    assert counts(spark, store_dir) == WHOLE
    armed = spark.read.parquet(first["deadlines"]).selectExpr("drone_id", "unix_seconds(declare_missing_date)").collect()
    assert [tuple(r) for r in armed] == [(1, int((NOON + timedelta(minutes=13)).timestamp()))]
    assert store.run_report_batch(spark, tables_dir, store_dir, run_id) == first
    assert counts(spark, store_dir) == WHOLE


def test_status_and_track_follow_the_newest_commit(spark, tables_dir, tmp_path):
    store_dir = str(tmp_path)
    store.run_report_batch(spark, tables_dir, store_dir)
    assert [r.section for r in status.store_status(spark, store_dir).collect()] == ["activity"] * 10
    sweep_store(spark, store_dir, NOON + timedelta(minutes=13))  # exactly at the deadline
    assert store.store.added_rows(spark, store_dir, "missing").count() == 0
    sweep_store(spark, store_dir, NOON + timedelta(minutes=14))
    sweep_store(spark, store_dir, NOON + timedelta(minutes=15))
    last = status.store_status(spark, store_dir).collect()[-1]
    assert (last.section, last.last_active, last.how_many) == ("missing", None, 1)
    assert store.store.added_rows(spark, store_dir, "missing").count() == 1
    assert spark.read.text(f"{store_dir}/export/missing").count() == 1
    later = [(1, NOON + timedelta(minutes=30), 0.0, 0.0, 1, NOON)]
    store.run_report_batch(spark, tables_dir, store_dir, raw=spark.createDataFrame(later, TABLE_SCHEMAS["position_reports"]))
    track = [r.event_timestamp.astimezone(timezone.utc) for r in status.store_track(spark, store_dir, 1).collect()]
    assert track == [NOON + timedelta(minutes=m) for m in (30, *range(11, 2, -1))]
    assert status.store_status(spark, store_dir).where("section = 'missing'").count() == 0
