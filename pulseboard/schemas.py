"""Fixed schemas of the raw tables and of the tables the jobs write.

Every reader passes an explicit schema: nothing is inferred, so a stream
and a batch job over the same folder see the same columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---- raw inputs -----------------------------------------------------------

APP_LOGS = _struct(("msg_id", _L), ("collector", _S), ("received_ms", _L), ("body", _S))

COLUMN_IMAGE = T.ArrayType(_struct(("name", _S), ("value", _S)))

CHANGE_ENTRIES = _struct(
    ("entry_id", _L),
    ("executed_ms", _L),
    ("entry_type", _S),
    ("schema_name", _S),
    ("table_name", _S),
    ("event_type", _S),
    ("row_data", T.ArrayType(_struct(("before", COLUMN_IMAGE), ("after", COLUMN_IMAGE)))),
)

ORDER_LINES = _struct(
    ("detail_id", _L),
    ("order_id", _L),
    ("sku_id", _L),
    ("sku_name", _S),
    ("img_url", _S),
    ("order_price", T.DecimalType(16, 2)),
    ("sku_num", _L),
    ("create_time", _S),
)

PAYMENTS = _struct(
    ("payment_id", _L),
    ("order_id", _L),
    ("payment_way", _S),
    ("payment_status", _S),
    ("total_amount", T.DecimalType(16, 2)),
    ("create_time", _S),
    ("payment_time", _S),
)

SHOP_USERS = _struct(
    ("user_id", _L),
    ("login_name", _S),
    ("nick_name", _S),
    ("name", _S),
    ("phone_num", _S),
    ("email", _S),
    ("user_level", _S),
    ("birthday", T.DateType()),
    ("gender", _S),
    ("create_time", T.TimestampType()),
    ("operate_time", T.TimestampType()),
)

SKU_INFO = _struct(
    ("sku_id", _L),
    ("spu_id", _L),
    ("price", T.DecimalType(16, 2)),
    ("sku_name", _S),
    ("sku_desc", _S),
    ("weight", T.DoubleType()),
    ("tm_id", _L),
    ("category3_id", _L),
    ("create_time", T.TimestampType()),
)

CATEGORIES = _struct(
    ("category3_id", _L),
    ("category3_name", _S),
    ("category2_id", _L),
    ("category2_name", _S),
    ("category1_id", _L),
    ("category1_name", _S),
)

PROVINCES = _struct(
    ("province_id", _L),
    ("name", _S),
    ("region_id", _S),
    ("area_code", _S),
    ("iso_code", _S),
)

RAW_TABLES = {
    "app_logs": APP_LOGS,
    "change_entries": CHANGE_ENTRIES,
    "order_lines": ORDER_LINES,
    "payments": PAYMENTS,
    "shop_users": SHOP_USERS,
    "sku_info": SKU_INFO,
    "categories": CATEGORIES,
    "provinces": PROVINCES,
}

# ---- written tables ---------------------------------------------------------

#: The daily active user table: one row per (log_date, uid), partitioned by log_date.
DAU_COLUMNS = [
    "log_date", "uid", "mid", "app_id", "area", "os", "channel", "version",
    "log_type", "ts", "log_hour",
]

#: Typed event rows, partitioned by log_date.
EVENT_COLUMNS = [
    "msg_id", "mid", "uid", "app_id", "area", "os", "event_id", "page_id",
    "next_page_id", "item_id", "ts", "log_date", "log_hour",
]

#: Text columns of an order_info image, in table order.
ORDER_TEXT_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel",
    "order_status", "payment_way", "user_id", "img_url", "total_amount",
    "expire_time", "delivery_address", "create_time", "operate_time",
    "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]

#: The order table: one row per order id, partitioned by create_date.
ORDER_COLUMNS = ORDER_TEXT_FIELDS + ["create_date", "create_hour"]

#: The sale detail table: one row per (dt, user_id, sku_id), partitioned by dt.
SALE_DETAIL_COLUMNS = [
    "dt", "user_id", "sku_id", "user_gender", "user_age", "user_level",
    "order_price", "sku_name", "sku_tm_id", "sku_category1_id",
    "sku_category2_id", "sku_category3_id", "sku_category1_name",
    "sku_category2_name", "sku_category3_name", "spu_id", "sku_num",
    "order_count", "order_amount",
]

_DEC = T.DecimalType(16, 2)
_AMT = T.DecimalType(26, 2)

SALE_DETAIL_SCHEMA = _struct(
    ("dt", _S), ("user_id", _S), ("sku_id", _S), ("user_gender", _S), ("user_age", _I),
    ("user_level", _I), ("order_price", _DEC), ("sku_name", _S), ("sku_tm_id", _S),
    ("sku_category1_id", _S), ("sku_category2_id", _S), ("sku_category3_id", _S),
    ("sku_category1_name", _S), ("sku_category2_name", _S), ("sku_category3_name", _S),
    ("spu_id", _S), ("sku_num", _L), ("order_count", _L), ("order_amount", _AMT),
)

DAU_SCHEMA = _struct(
    ("log_date", _S), ("uid", _S), ("mid", _S), ("app_id", _S), ("area", _S), ("os", _S),
    ("channel", _S), ("version", _S), ("log_type", _S), ("ts", _L), ("log_hour", _S),
    ("msg_id", _L),
)

EVENT_SCHEMA = _struct(
    ("msg_id", _L), ("mid", _S), ("uid", _S), ("app_id", _S), ("area", _S), ("os", _S),
    ("event_id", _S), ("page_id", _I), ("next_page_id", _I), ("item_id", _L), ("ts", _L),
    ("log_date", _S), ("log_hour", _S),
)

ORDER_SCHEMA = T.StructType(
    [T.StructField(n, _DEC if n == "total_amount" else _S, True) for n in ORDER_COLUMNS]
    + [T.StructField("executed_ms", _L, True), T.StructField("entry_id", _L, True),
       T.StructField("row_index", _I, True)]
)

#: Order lines with what belongs to them: one row per detail_id, partitioned by create_date.
WIDE_LINE_SCHEMA = _struct(
    ("detail_id", _L), ("order_id", _L), ("create_date", _S), ("create_hour", _S), ("user_id", _S),
    ("user_gender", _S), ("user_age", _I), ("province_id", _S), ("province_name", _S),
    ("sku_id", _L), ("sku_name", _S), ("category1_name", _S), ("category2_name", _S),
    ("category3_name", _S), ("sku_num", _L), ("order_price", _DEC), ("line_amount", _AMT),
)
