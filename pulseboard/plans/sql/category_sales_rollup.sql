-- Daily amount, units and buyers by category level with subtotals.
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
lines AS (SELECT DISTINCT ON (detail_id) * FROM order_lines),
per AS (
    SELECT o.create_date AS dt, o.user_id AS order_user, l.sku_id,
           CAST(coalesce(sum(l.sku_num), 0) AS BIGINT) AS sku_num,
           count(DISTINCT o.id) AS order_count,
           CAST(coalesce(sum(l.order_price * l.sku_num), 0) AS DECIMAL(26,2)) AS order_amount
    FROM lines l JOIN orders o ON CAST(l.order_id AS VARCHAR) = o.id
    GROUP BY ALL
),
detail AS (
    SELECT per.dt, per.order_user AS user_id, CAST(per.sku_id AS VARCHAR) AS sku_id,
           upper(trim(u.gender)) AS user_gender,
           CAST((year(try_cast(per.dt AS DATE)) - year(u.birthday) - CASE WHEN month(try_cast(per.dt AS DATE)) < month(u.birthday) OR (month(try_cast(per.dt AS DATE)) = month(u.birthday) AND day(try_cast(per.dt AS DATE)) < day(u.birthday)) THEN 1 ELSE 0 END) AS INTEGER) AS user_age,
           try_cast(u.user_level AS INTEGER) AS user_level,
           s.price AS order_price, s.sku_name,
           CAST(s.tm_id AS VARCHAR) AS sku_tm_id,
           CAST(c.category1_id AS VARCHAR) AS sku_category1_id,
           CAST(c.category2_id AS VARCHAR) AS sku_category2_id,
           CAST(c.category3_id AS VARCHAR) AS sku_category3_id,
           c.category1_name AS sku_category1_name,
           c.category2_name AS sku_category2_name,
           c.category3_name AS sku_category3_name,
           CAST(s.spu_id AS VARCHAR) AS spu_id,
           per.sku_num, per.order_count, per.order_amount
    FROM per
    JOIN shop_users u ON CAST(u.user_id AS VARCHAR) = per.order_user
    JOIN sku_info s ON s.sku_id = per.sku_id
    JOIN categories c ON c.category3_id = s.category3_id
),
report AS (SELECT max(dt) AS d FROM detail),
hits AS (SELECT * FROM detail WHERE dt = (SELECT d FROM report))
SELECT dt,
       CAST(CASE WHEN grouping(sku_category2_id) = 1 THEN 1 WHEN grouping(sku_category3_id) = 1 THEN 2 ELSE 3 END AS INTEGER) AS level,
       sku_category1_id, sku_category2_id, sku_category3_id,
       CAST(sum(order_amount) AS DECIMAL(26,2)) AS order_amount,
       CAST(sum(sku_num) AS BIGINT) AS units,
       count(DISTINCT user_id) AS buyers
FROM detail
GROUP BY GROUPING SETS ((dt, sku_category1_id), (dt, sku_category1_id, sku_category2_id),
                        (dt, sku_category1_id, sku_category2_id, sku_category3_id))
