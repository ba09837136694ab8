-- Order status changes per day from update images.
WITH changes AS (
    SELECT entry_id, executed_ms, unnest(row_data) AS r, unnest(range(len(row_data))) AS row_index
    FROM change_entries
    WHERE entry_type = 'ROWDATA' AND schema_name = 'shop_online' AND table_name = 'order_info'
      AND event_type = 'UPDATE'
),
moves AS (
    SELECT DISTINCT entry_id, row_index, strftime(make_timestamp(executed_ms * 1000), '%Y-%m-%d') AS change_date,
           list_filter(r.before, lambda x: x.name = 'order_status')[1].value AS from_status,
           list_filter(r.after, lambda x: x.name = 'order_status')[1].value AS to_status,
           list_filter(r.after, lambda x: x.name = 'id')[1].value AS id
    FROM changes
)
SELECT change_date, from_status, to_status, count(*) AS changes,
       count(DISTINCT id) FILTER (WHERE id <> '') AS orders
FROM moves WHERE from_status IS DISTINCT FROM to_status
GROUP BY ALL
