-- Every line of a valid order with its order, buyer, product and province.
WITH order_rows AS (
    SELECT entry_id, executed_ms, unnest(row_data) AS r, unnest(range(len(row_data))) AS row_index
    FROM change_entries
    WHERE entry_type = 'ROWDATA' AND schema_name = 'shop_online'
      AND table_name = 'order_info' AND event_type = 'INSERT'
),
inserts AS (
    SELECT entry_id, executed_ms, row_index,
           list_filter(r.after, lambda x: x.name = 'id')[1].value AS id,
           list_filter(r.after, lambda x: x.name = 'create_time')[1].value AS create_time,
           list_filter(r.after, lambda x: x.name = 'user_id')[1].value AS user_id,
           list_filter(r.after, lambda x: x.name = 'province_id')[1].value AS province_id
    FROM order_rows
),
orders AS (
    SELECT id, user_id, province_id, substr(create_time, 1, 10) AS create_date,
           substr(create_time, 12, 2) AS create_hour
    FROM inserts
    WHERE id <> '' AND regexp_matches(create_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY executed_ms DESC, entry_id DESC, row_index DESC) = 1
),
lines AS (SELECT DISTINCT detail_id, order_id, sku_id, sku_num, order_price FROM order_lines)
SELECT detail_id, order_id, create_date, create_hour, o.user_id,
       upper(trim(u.gender, E' \t\n\r\f\v')) AS user_gender,
       CAST(year(try_cast(create_date AS DATE)) - year(u.birthday)
                - CAST(strftime(try_cast(create_date AS DATE), '%m%d') < strftime(u.birthday, '%m%d') AS INTEGER)
                AS INTEGER) AS user_age,
       o.province_id, p.name AS province_name, l.sku_id, s.sku_name,
       c.category1_name, c.category2_name, c.category3_name, l.sku_num, l.order_price,
       CAST(l.order_price * l.sku_num AS DECIMAL(26,2)) AS line_amount
FROM lines l
JOIN orders o ON o.id = CAST(l.order_id AS VARCHAR)
LEFT JOIN shop_users u ON CAST(u.user_id AS VARCHAR) = o.user_id
LEFT JOIN provinces p ON CAST(p.province_id AS VARCHAR) = o.province_id
LEFT JOIN sku_info s ON s.sku_id = l.sku_id
LEFT JOIN categories c ON c.category3_id = s.category3_id
