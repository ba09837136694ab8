-- Messages for the three topics: stamped startup and event logs, and inserted orders.
WITH logs AS (
    SELECT DISTINCT msg_id, received_ms, try_cast(body AS JSON) AS j FROM app_logs
),
elements AS (
    SELECT entry_id, unnest(row_data) AS r, unnest(range(len(row_data))) AS row_index
    FROM (SELECT DISTINCT ON (entry_id) * FROM change_entries)
    WHERE entry_type = 'ROWDATA' AND schema_name = 'shop_online'
      AND table_name = 'order_info' AND event_type = 'INSERT'
),
fields AS (
    SELECT entry_id, row_index, unnest(r.after) AS f, unnest(range(len(r.after))) AS place FROM elements
),
last_fields AS (
    SELECT entry_id, row_index, f.name AS name, f.value AS value
    FROM fields WHERE f.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry_id, row_index, f.name ORDER BY place DESC) = 1
),
orders AS (
    SELECT entry_id, row_index, CAST(json_group_object(name, value) AS VARCHAR) AS value
    FROM last_fields GROUP BY ALL
)
SELECT 'topic_' || (j->>'logType') AS topic, msg_id AS source_id, 0 AS row_index,
       CAST(json_merge_patch(j, json_object('ts', received_ms)) AS VARCHAR) AS value
FROM logs WHERE json_type(j) = 'OBJECT' AND j->>'logType' IN ('startup', 'event')
UNION ALL
SELECT 'topic_order', entry_id, row_index, coalesce(value, '{}')
FROM elements LEFT JOIN orders USING (entry_id, row_index)
