-- Orders, paid orders and seconds until payment, per creation day.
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
first_paid AS (
    SELECT CAST(order_id AS VARCHAR) AS id, min(try_strptime(payment_time, '%Y-%m-%d %H:%M:%S')) AS paid_at
    FROM paid GROUP BY order_id
),
lags AS (
    SELECT substr(create_time, 1, 10) AS create_date, p.id AS paid_id,
           date_diff('second', try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), paid_at) AS lag
    FROM orders o LEFT JOIN first_paid p ON o.id = p.id
)
SELECT create_date, count(*) AS orders, count(paid_id) AS paid_orders,
       count(paid_id) / count(*) AS paid_share, count(lag) AS timed_orders,
       quantile_disc(lag, 0.5) AS p50_s, quantile_disc(lag, 0.9) AS p90_s, quantile_disc(lag, 0.99) AS p99_s
FROM lags GROUP BY create_date
