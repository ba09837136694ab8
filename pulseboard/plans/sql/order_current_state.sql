-- Current state of every order after all inserts, updates and deletes.
WITH changes AS (
    SELECT entry_id, executed_ms, event_type, unnest(row_data) AS r, unnest(range(len(row_data))) AS row_index
    FROM change_entries
    WHERE entry_type = 'ROWDATA' AND schema_name = 'shop_online' AND table_name = 'order_info'
      AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
keyed AS (
    SELECT entry_id, executed_ms, event_type, row_index,
           CASE WHEN event_type = 'DELETE' THEN list_filter(r.before, lambda x: x.name = 'id')[1].value ELSE list_filter(r.after, lambda x: x.name = 'id')[1].value END AS id,
           list_filter(r.after, lambda x: x.name = 'order_status')[1].value AS order_status,
           list_filter(r.after, lambda x: x.name = 'user_id')[1].value AS user_id,
           list_filter(r.after, lambda x: x.name = 'province_id')[1].value AS province_id,
           list_filter(r.after, lambda x: x.name = 'total_amount')[1].value AS total_amount,
           list_filter(r.after, lambda x: x.name = 'create_time')[1].value AS create_time,
           list_filter(r.after, lambda x: x.name = 'operate_time')[1].value AS operate_time
    FROM changes
),
last_change AS (
    SELECT * FROM keyed WHERE coalesce(id <> '', false)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY executed_ms DESC, entry_id DESC, row_index DESC) = 1
)
SELECT id, order_status, user_id, province_id, try_cast(total_amount AS DECIMAL(16,2)) AS total_amount,
       create_time, operate_time, event_type AS last_event, executed_ms AS last_change_ms
FROM last_change WHERE event_type <> 'DELETE'
