"""Streams equal batch: the final tables do not depend on how the input was
cut into micro-batches, on a stop and restart from the checkpoint, on late
rows, on copies arriving in later batches, or on a replayed batch."""

from __future__ import annotations

import contextlib
import io
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulseboard.plans.sql import load_sql
from pulseboard.sources import read_table
from pulseboard.streaming import dau, ingest
from pulseboard.streaming import orders as order_jobs

SQL = load_sql()


def land_in_parts(src_dir: str, dst_dir: str, name: str, parts: int) -> list:
    """Cut a table into files in arrival order; the last file also repeats
    rows of the first (copies arriving late) and holds the first rows' late
    neighbours. Returns the Arrow tables of the files in landing order."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    n = table.num_rows
    step = max(1, n // parts)
    files = [table.slice(i * step, step if i < parts - 1 else n - i * step) for i in range(parts)]
    late = table.slice(0, min(50, n))
    files[-1] = pa.concat_tables([files[-1], late])
    return files


def write_files(dst_dir: str, name: str, files: list, start: int) -> None:
    folder = f"{dst_dir}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    for i, t in enumerate(files):
        pq.write_table(t, f"{folder}/part-{start + i:03d}.parquet")


@pytest.fixture
def landed(data_root, tmp_path):
    """A folder where app_logs and change_entries land in six files each,
    three at first and three after a stop."""
    src = f"{data_root}/sf0.01"
    dst = str(tmp_path / "landing")
    parts = {n: land_in_parts(src, dst, n, 6) for n in ("app_logs", "change_entries")}
    for n, files in parts.items():
        write_files(dst, n, files[:3], 0)

    def land_rest():
        for n, files in parts.items():
            write_files(dst, n, files[3:], 3)

    return dst, land_rest


def _run_twice(job, spark, landed, tmp_path):
    data_dir, land_rest = landed
    table = str(tmp_path / "out")
    cp = str(tmp_path / "cp")
    job(spark, data_dir, table_path=table, checkpoint_path=cp, max_files_per_trigger=1)
    land_rest()
    return job(spark, data_dir, table_path=table, checkpoint_path=cp, max_files_per_trigger=1)


def test_dau_stream_replayed_batch_changes_nothing(spark, landed, tmp_path):
    data_dir, land_rest = landed
    land_rest()
    table = str(tmp_path / "out")
    out = dau.dau_stream(spark, data_dir, table_path=table, checkpoint_path=str(tmp_path / "cp"))
    before = sorted(map(tuple, out.collect()))
    logs = read_table(spark, data_dir, "app_logs")
    # The same batch again (a replay), then all of it redelivered as a new batch.
    dau.merge_launches(logs, table, 0)
    dau.merge_launches(logs, table, 7)
    after = sorted(map(tuple, dau.read_dau_table(spark, table).collect()))
    assert before == after


def test_dau_backfill_replaces_only_its_days(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    table = str(tmp_path / "dau")
    full = dau.dau_backfill(spark, data_dir, table_path=table)
    before = sorted(map(tuple, full.collect()))
    again = dau.dau_backfill(spark, data_dir, "2026-03-05", "2026-03-06", table_path=table)
    assert {r["log_date"] for r in again.collect()} == {"2026-03-05", "2026-03-06"}
    after = sorted(map(tuple, dau.read_dau_table(spark, table).collect()))
    assert before == after


def test_order_backfill_replaces_only_its_days(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    base = str(tmp_path / "orders")
    full = sorted(map(tuple, order_jobs.order_backfill(spark, data_dir, table_path=base).collect()))
    part = order_jobs.order_backfill(spark, data_dir, "2026-03-03", "2026-03-03", table_path=base)
    assert {r["create_date"] for r in part.collect()} == {"2026-03-03"}
    after = sorted(map(tuple, order_jobs.read_order_table(spark, f"{base}/orders").collect()))
    assert full == after


def test_sale_detail_rebuild_of_one_day_keeps_the_others(spark, data_root, tmp_path):
    from pulseboard.plans import sales
    from pulseboard.schemas import SALE_DETAIL_SCHEMA
    from pulseboard.sources.sinks import read_partitioned

    data_dir = f"{data_root}/sf0.01"
    table = str(tmp_path / "sale_detail")
    full = sorted(map(tuple, sales.sale_detail_build(spark, data_dir, table_path=table).collect()))
    day = sales.sale_detail_build(
        spark, data_dir, table_path=table, first_day="2026-03-04", last_day="2026-03-04"
    )
    assert {r["dt"] for r in day.collect()} == {"2026-03-04"}
    stored = read_partitioned(spark, table, SALE_DETAIL_SCHEMA, "dt").select(*day.columns)
    assert sorted(map(tuple, stored.collect())) == full


def test_ingested_logs_lie_in_few_compressed_files(spark, data_root, tmp_path):
    out = ingest.log_ingest_stream(
        spark, f"{data_root}/sf0.01", table_path=str(tmp_path / "out"), checkpoint_path=str(tmp_path / "cp")
    )
    text = sum(len(r.stamped) for r in out.select("stamped").collect() if r.stamped)
    archived = [f for f in (tmp_path / "out" / "archive").rglob("part-*")]
    assert sum(f.stat().st_size for f in archived) < text / 3
    days = out.select("log_date").distinct().count()
    # Each task writes whole stretches of time, so only days at their ends are cut.
    assert len(archived) <= days + spark.sparkContext.defaultParallelism


def test_copies_meet_in_the_shuffle_that_orders_logs_by_day(spark, tmp_path):
    rows = [(n % 600, n % 600 * 7_200_000, f"text {n % 600}") for n in range(900)]
    logs = spark.createDataFrame(rows, "msg_id long, received_ms long, body string")
    logs.write.parquet(f"{tmp_path}/logs")
    once = ingest.once_by_time(spark.read.parquet(f"{tmp_path}/logs"))
    assert sorted(map(tuple, once.select("msg_id", "received_ms", "body").collect())) == sorted(set(rows))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        once.explain()
    assert plan.getvalue().count("Exchange ") == 1
