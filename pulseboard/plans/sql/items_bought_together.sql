-- SKU pairs found in one order, with support, confidence and lift.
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
           list_filter(r.after, lambda x: x.name = 'total_amount')[1].value AS total_amount
    FROM order_rows
),
orders AS (
    SELECT id, create_time, try_cast(total_amount AS DECIMAL(16,2)) AS amount
    FROM inserts
    WHERE id <> '' AND regexp_matches(create_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY executed_ms DESC, entry_id DESC, row_index DESC) = 1
),
baskets AS (
    SELECT DISTINCT id, sku_id FROM order_lines JOIN orders ON id = CAST(order_id AS VARCHAR)
),
total AS (SELECT count(DISTINCT id) AS n FROM baskets),
per_sku AS (SELECT sku_id, count(*) AS n FROM baskets GROUP BY sku_id),
pairs AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders
    FROM baskets a JOIN baskets b ON a.id = b.id AND a.sku_id < b.sku_id
    GROUP BY ALL
)
SELECT sku_a, sku_b, orders, a.n AS orders_a, b.n AS orders_b, orders / total.n AS support,
       orders / a.n AS confidence_ab, orders / b.n AS confidence_ba,
       (orders / a.n) / (b.n / total.n) AS lift
FROM pairs JOIN per_sku a ON a.sku_id = sku_a JOIN per_sku b ON b.sku_id = sku_b, total
