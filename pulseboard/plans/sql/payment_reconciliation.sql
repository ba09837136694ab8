-- Orders whose payments do not add up to their amount, and payments without an order.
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
paid AS (
    SELECT DISTINCT payment_id, order_id, total_amount, payment_time FROM payments
    WHERE upper(trim(payment_status, E' \t\n\r\f\v')) = 'PAID'
),
sums AS (
    SELECT order_id, count(*) AS payments, sum(total_amount) AS paid_amount FROM paid GROUP BY order_id
)
SELECT order_id, payments, paid_amount, amount AS order_amount, paid_amount - amount AS difference,
       CASE WHEN id IS NULL THEN 'no_order' WHEN amount IS NULL THEN 'no_amount'
            WHEN paid_amount > amount THEN 'overpaid' ELSE 'underpaid' END AS issue
FROM sums LEFT JOIN orders ON id = CAST(order_id AS VARCHAR)
WHERE paid_amount IS DISTINCT FROM amount
