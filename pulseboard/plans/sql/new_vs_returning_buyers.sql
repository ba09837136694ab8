-- Each creation day's buyers split into first-time and returning buyers.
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
buyers AS (SELECT create_date, user_id, count(*) AS n FROM orders WHERE user_id <> '' GROUP BY ALL),
firsts AS (SELECT user_id, substr(min(create_time), 1, 10) AS first_day FROM orders WHERE user_id <> '' GROUP BY user_id)
SELECT b.create_date, count(*) AS buyers,
       count(*) FILTER (WHERE f.first_day = b.create_date) AS new_buyers,
       count(*) - count(*) FILTER (WHERE f.first_day = b.create_date) AS returning_buyers,
       CAST(sum(b.n) AS BIGINT) AS orders
FROM buyers b JOIN firsts f USING (user_id)
GROUP BY b.create_date
