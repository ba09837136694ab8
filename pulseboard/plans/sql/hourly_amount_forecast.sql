-- Expected order amount per hour of the latest creation day, from the same
-- hours of the previous seven days scaled by the day's amount so far.
WITH order_rows AS (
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
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h)),
report AS (SELECT max(create_date) AS d FROM orders),
days AS (
    SELECT strftime(CAST((SELECT d FROM report) AS DATE) - CAST(k AS INTEGER), '%Y-%m-%d') AS day
    FROM range(0, 8) t(k)
),
per AS (
    SELECT create_date AS day, create_hour AS hour, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount
    FROM orders WHERE create_date IN (SELECT day FROM days) GROUP BY ALL
),
by_hour AS (
    SELECT hour,
           sum(amount) FILTER (WHERE day = (SELECT d FROM report)) AS actual,
           coalesce(sum(amount) FILTER (WHERE day <> (SELECT d FROM report)), 0) / 7 AS baseline
    FROM per GROUP BY hour
),
grid AS (SELECT h.hour, b.actual, coalesce(b.baseline, 0) AS baseline FROM hours h LEFT JOIN by_hour b USING (hour)),
marked AS (
    SELECT *, coalesce(hour <= max(CASE WHEN actual IS NOT NULL THEN hour END) OVER (), false) AS seen
    FROM grid
),
shown AS (SELECT *, CASE WHEN seen THEN coalesce(actual, 0) END AS actual_out FROM marked),
scaled AS (
    SELECT *, sum(actual_out) OVER () AS so_far,
           sum(CASE WHEN seen THEN baseline END) OVER () AS base_so_far
    FROM shown
)
SELECT hour, actual_out AS actual, baseline,
       CASE WHEN seen THEN actual_out
            ELSE baseline * (CASE WHEN base_so_far > 0 THEN so_far / base_so_far ELSE 1.0 END) END AS expected,
       NOT seen AS is_forecast
FROM scaled
