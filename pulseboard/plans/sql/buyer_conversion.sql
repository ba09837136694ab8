-- Active users, buyers and active buyers per day.
WITH raw AS (
    SELECT msg_id, received_ms,
           strftime(make_timestamp(received_ms * 1000), '%Y-%m-%d') AS log_date,
           strftime(make_timestamp(received_ms * 1000), '%H') AS log_hour,
           try_cast(body AS JSON) AS j
    FROM app_logs
),
logs AS (
    SELECT msg_id, received_ms, log_date, log_hour,
           j->>'logType' AS log_type, j->>'mid' AS mid, j->>'uid' AS uid,
           j->>'appId' AS app_id, j->>'area' AS area, j->>'os' AS os,
           j->>'channel' AS channel, j->>'version' AS version, j->>'eventId' AS event_id,
           CASE WHEN json_type(j->'pageId') IN ('UBIGINT', 'BIGINT') THEN try_cast(j->>'pageId' AS INTEGER) END AS page_id,
           CASE WHEN json_type(j->'nextPageId') IN ('UBIGINT', 'BIGINT') THEN try_cast(j->>'nextPageId' AS INTEGER) END AS next_page_id,
           CASE WHEN json_type(j->'itemId') IN ('UBIGINT', 'BIGINT') THEN try_cast(j->>'itemId' AS BIGINT) END AS item_id,
           CASE WHEN json_type(j->'ts') IN ('UBIGINT', 'BIGINT') THEN try_cast(j->>'ts' AS BIGINT) END AS client_ts
    FROM raw
    WHERE json_type(j) = 'OBJECT'
),
startups AS (SELECT * FROM logs WHERE log_type = 'startup'),
events AS (SELECT * FROM logs WHERE log_type = 'event'),
launches AS (SELECT * FROM startups WHERE coalesce(uid <> '', false)),
order_rows AS (
    SELECT entry_id, executed_ms, unnest(row_data) AS r, unnest(range(len(row_data))) AS row_index
    FROM change_entries
    WHERE entry_type = 'ROWDATA' AND schema_name = 'shop_online'
      AND table_name = 'order_info' AND event_type = 'INSERT'
),
inserts AS (
    SELECT entry_id, executed_ms, CAST(row_index AS INTEGER) AS row_index,
           list_filter(r.after, lambda x: x.name = 'id')[1].value AS id,
           list_filter(r.after, lambda x: x.name = 'province_id')[1].value AS province_id,
           list_filter(r.after, lambda x: x.name = 'consignee')[1].value AS consignee,
           list_filter(r.after, lambda x: x.name = 'order_comment')[1].value AS order_comment,
           list_filter(r.after, lambda x: x.name = 'consignee_tel')[1].value AS consignee_tel,
           list_filter(r.after, lambda x: x.name = 'order_status')[1].value AS order_status,
           list_filter(r.after, lambda x: x.name = 'payment_way')[1].value AS payment_way,
           list_filter(r.after, lambda x: x.name = 'user_id')[1].value AS user_id,
           list_filter(r.after, lambda x: x.name = 'img_url')[1].value AS img_url,
           list_filter(r.after, lambda x: x.name = 'total_amount')[1].value AS total_amount,
           list_filter(r.after, lambda x: x.name = 'expire_time')[1].value AS expire_time,
           list_filter(r.after, lambda x: x.name = 'delivery_address')[1].value AS delivery_address,
           list_filter(r.after, lambda x: x.name = 'create_time')[1].value AS create_time,
           list_filter(r.after, lambda x: x.name = 'operate_time')[1].value AS operate_time,
           list_filter(r.after, lambda x: x.name = 'tracking_no')[1].value AS tracking_no,
           list_filter(r.after, lambda x: x.name = 'parent_order_id')[1].value AS parent_order_id,
           list_filter(r.after, lambda x: x.name = 'out_trade_no')[1].value AS out_trade_no,
           list_filter(r.after, lambda x: x.name = 'trade_body')[1].value AS trade_body
    FROM order_rows
),
orders AS (
    SELECT *, substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour,
           try_cast(total_amount AS DECIMAL(16,2)) AS amount
    FROM inserts
    WHERE coalesce(id <> '', false) AND coalesce(regexp_matches(create_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}'), false)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY executed_ms DESC, entry_id DESC, row_index DESC) = 1
),
active AS (SELECT DISTINCT log_date AS day, uid FROM launches),
buyers AS (SELECT DISTINCT create_date AS day, user_id AS uid FROM orders WHERE user_id <> ''),
buyer_counts AS (SELECT day, count(*) AS buyers FROM buyers GROUP BY day),
per AS (
    SELECT a.day, count(*) AS dau, count(b.uid) AS active_buyers
    FROM active a LEFT JOIN buyers b ON b.day = a.day AND b.uid = a.uid GROUP BY a.day
)
SELECT per.day, per.dau, coalesce(bc.buyers, 0) AS buyers, per.active_buyers,
       CAST(per.active_buyers AS DOUBLE) / per.dau AS conversion
FROM per LEFT JOIN buyer_counts bc USING (day)
