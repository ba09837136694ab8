"""Orders from hand-made change entries: only inserts of the live shop's
order table count, one record per changed row, the latest insert of an id
wins, rows without id or usable time are rejected, contact fields masked."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from pulseboard.plans import orders
from pulseboard.schemas import CHANGE_ENTRIES
from pulseboard.streaming import orders as order_jobs

T0 = 1772323200000  # 2026-03-01 00:00 UTC


def image(**cols):
    return [{"name": k, "value": v} for k, v in cols.items()]


def order(oid, time="2026-03-01 07:05:00", amount="12.50", name="张三丰", tel="13812345678"):
    return image(id=oid, create_time=time, total_amount=amount, consignee=name,
                 consignee_tel=tel, user_id="42", province_id="5", order_status="1001")


# Change entries made up for the test: (entry_id, ms, entry_type, schema, table, event, rows).
ENTRIES = [
    (1, T0 + 1, "ROWDATA", "shop_online", "order_info", "INSERT",
     [([], order("1")), ([], order("2", amount="")), ([], order("3"))]),
    (2, T0 + 2, "ROWDATA", "shop_online", "order_info", "UPDATE",
     [(order("1"), order("1", amount="99.00"))]),
    (3, T0 + 3, "ROWDATA", "shop_online", "order_info", "DELETE", [(order("2"), [])]),
    (4, T0 + 4, "ROWDATA", "shop_staging", "order_info", "INSERT", [([], order("9"))]),
    (5, T0 + 5, "ROWDATA", "shop_online", "payment_info", "INSERT", [([], order("8"))]),
    (6, T0 + 6, "TRANSACTIONEND", "shop_online", "", "QUERY", []),
    (7, T0 + 7, "ROWDATA", "shop_online", "order_info", "INSERT", []),
    (8, T0 + 8, "ROWDATA", "shop_online", "order_info", "INSERT",
     [([], order("4", time="2026-03-02")), ([], order("", time="2026-03-01 09:00:00")),
      ([], order("5", tel=None, name=None)),
      ([], order("3", amount="N/A", time="2026-03-01 08:00:00", name="", tel="+8613812345678"))]),
]


def land(folder: str) -> None:
    os.makedirs(f"{folder}/change_entries.parquet", exist_ok=True)
    rows = [
        {"entry_id": e, "executed_ms": ms, "entry_type": et, "schema_name": sn, "table_name": tn,
         "event_type": ev, "row_data": [{"before": b, "after": a} for b, a in rd]}
        for e, ms, et, sn, tn, ev, rd in ENTRIES
    ]
    rows.append(dict(rows[0]))  # a redelivered copy of the first entry
    schema = pa.schema([
        ("entry_id", pa.int64()), ("executed_ms", pa.int64()), ("entry_type", pa.string()),
        ("schema_name", pa.string()), ("table_name", pa.string()), ("event_type", pa.string()),
        ("row_data", pa.list_(pa.struct([
            ("before", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))),
            ("after", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))),
        ]))),
    ])
    assert [f.name for f in schema] == CHANGE_ENTRIES.fieldNames()
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/change_entries.parquet/part-0.parquet")


def test_order_table(spark, tmp_path):
    data = str(tmp_path / "data")
    land(data)
    table = order_jobs.order_cdc_stream(
        spark, data, table_path=str(tmp_path / "orders"), checkpoint_path=str(tmp_path / "cp")
    )
    got = {r["id"]: r for r in table.collect()}
    assert sorted(got) == ["1", "2", "3", "5"]
    assert got["1"]["total_amount"] == Decimal("12.50")
    assert got["2"]["total_amount"] is None
    # The later insert of id 3 wins: its time, its unparsable amount.
    assert got["3"]["create_time"] == "2026-03-01 08:00:00" and got["3"]["total_amount"] is None
    assert got["3"]["consignee"] == "**" and got["3"]["consignee_tel"] == "+861****345678"
    assert got["1"]["consignee"] == "张**" and got["1"]["consignee_tel"] == "138****5678"
    assert got["5"]["consignee"] is None and got["5"]["consignee_tel"] is None
    assert (got["1"]["create_date"], got["1"]["create_hour"]) == ("2026-03-01", "07")


def test_rejects_and_current_state(spark, tmp_path):
    data = str(tmp_path / "data")
    land(data)
    rejects = {(r["entry_id"], r["row_index"]): r["reason"] for r in orders.order_rejects(spark, data).collect()}
    assert rejects == {(8, 0): "bad_time", (8, 1): "no_id"}
    state = {r["id"]: r for r in orders.order_current_state(spark, data).collect()}
    assert sorted(state) == ["1", "3", "4", "5"]
    assert state["1"]["last_event"] == "UPDATE" and state["1"]["total_amount"] == Decimal("99.00")
    totals = orders.order_amount_total(spark, data, "2026-03-01").collect()[0]
    assert totals["orders"] == 4 and totals["order_amount"] == Decimal("25.00")
    flat = orders.cdc_flatten(spark, data).collect()
    assert len(flat) == 3 + 1 + 1 + 1 + 1 + 4
