"""Compacted day tables: the same rows in fewer files, also when streams go on or a run stops."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from pulseboard.sources import versions
from pulseboard.streaming import compaction, dau, events, orders

JOBS = {"dau": dau.dau_stream, "events": events.event_log_stream, "": orders.order_cdc_stream}
SMALL = "sf0.001"


def land(data_root: str, folder: str, parts: range) -> None:
    """Copy some of three shares of the logs and change entries, which all have rows of each
    day; every share repeats some rows of the first."""
    for name in ("app_logs", "change_entries"):
        table = pq.read_table(f"{data_root}/{SMALL}/{name}.parquet")
        os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
        for part in parts:
            rows = [*range(part, table.num_rows, 3), *range(0, 150, 5)]
            pq.write_table(table.take(rows), f"{folder}/{name}.parquet/{part}.parquet")


def stream(spark, folder: str, base: str) -> dict[str, list[str]]:
    """Run the jobs over what has landed; returns their tables' rows."""
    found = {}
    for name, job in JOBS.items():
        out = job(
            spark, folder, table_path=f"{base}/{name}".rstrip("/"), checkpoint_path=f"{base}-cp/{name or 'orders'}",
            max_files_per_trigger=1,
        )
        found[name] = sorted(map(str, out.collect()))
    return found


def files(base: str) -> set[str]:
    return {os.path.join(at, f) for at, _, names in os.walk(base) for f in names}


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_path_factory):
    path = tmp_path_factory.mktemp("built")
    land(data_root, f"{path}/landed", range(2))
    return path, stream(spark, f"{path}/landed", f"{path}/tables")


@pytest.fixture
def tables(built, tmp_path):
    """The landed logs, and a copy of the tables that the jobs made of them."""
    path, rows = built
    for name in ("tables", "tables-cp"):
        shutil.copytree(path / name, tmp_path / name)
    return f"{path}/landed", f"{tmp_path}/tables", rows


def read(spark, base: str) -> dict[str, list[str]]:
    tables = {
        "dau": dau.read_dau_table(spark, f"{base}/dau"),
        "events": events.read_event_table(spark, f"{base}/events"),
        "": orders.read_order_table(spark, f"{base}/orders"),
    }
    return {name: sorted(map(str, rows.collect())) for name, rows in tables.items()}


def test_rows_stay_and_files_get_fewer(spark, data_root, tables):
    folder, base, before = tables
    held = files(base)
    result = compaction.compact_day_tables(spark, folder, base_path=base).collect()
    assert read(spark, base) == before
    assert held <= files(base)  # nothing is removed
    assert {r.table_name for r in result} == {"dau", "event", "order"}
    assert all(r.files_after == 1 <= r.files_before for r in result)
    assert sum(r.files_before for r in result) > 1.5 * len(result)
    assert sum(r.rows for r in result) == sum(map(len, before.values()))

    again = compaction.compact_day_tables(spark, folder, base_path=base).collect()
    assert {(r.table_name, r.day, r.rows) for r in again} == {(r.table_name, r.day, r.rows) for r in result}
    assert all(r.files_before == r.files_after == 1 for r in again)

    # Late and repeated rows for compacted days, and a second compaction.
    land(data_root, folder, range(2, 3))
    after = stream(spark, folder, base)
    assert after == stream(spark, folder, f"{base}-plain")
    compaction.compact_day_tables(spark, folder, base_path=base)
    assert read(spark, base) == after


def test_open_days_keep_their_files(spark, tables):
    folder, base, before = tables
    result = compaction.compact_day_tables(spark, folder, "2026-03-05", base)
    assert {r.day for r in result.collect()} and max(r.day for r in result.collect()) <= "2026-03-05"
    assert read(spark, base) == before


def test_a_stopped_run_changes_nothing(spark, tables, monkeypatch):
    """The run ends after its rows are written, before the pointer is."""
    folder, base, before = tables

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(versions, "pointers", stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact_table(spark, compaction.day_tables(f"{base}/dau", "", "")[0])
    assert read(spark, base) == before
    compaction.compact_day_tables(spark, folder, base_path=base)
    assert read(spark, base) == before


def test_without_tables(spark, data_root, tmp_path):
    assert compaction.compact_day_tables(spark, "", base_path=str(tmp_path)).count() == 0
    result = compaction.compact_day_tables(spark, f"{data_root}/{SMALL}").collect()
    assert all(r.files_after <= r.files_before for r in result)


def test_large_tables_land_in_small_files(spark, data_root, tmp_path):
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    size = os.path.getsize(f"{data_root}/{SMALL}/app_logs.parquet")
    spark.conf.set(setting, size // 10)  # as if the table were ten times what a task reads
    try:
        per_batch = compaction.land_in_batches(spark, f"{data_root}/{SMALL}", str(tmp_path))
    finally:
        spark.conf.set(setting, usual)
    rows = [pq.read_metadata(f).num_rows for f in (tmp_path / "app_logs.parquet").glob("*.parquet")]
    total = pq.read_metadata(f"{data_root}/{SMALL}/app_logs.parquet").num_rows
    assert len(rows) == 3 * per_batch["app_logs"] and sum(rows) == total
    assert max(rows) < total / 8
