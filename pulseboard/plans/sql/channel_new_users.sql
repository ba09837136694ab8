-- New users per day by the channel of their first launch.
WITH raw AS (
    SELECT msg_id, received_ms,
           strftime(make_timestamp(received_ms * 1000), '%Y-%m-%d') AS log_date,
           strftime(make_timestamp(received_ms * 1000), '%H') AS log_hour,
           try_cast(body AS JSON) AS j
    FROM app_logs
),
logs AS (
    SELECT msg_id, received_ms, log_date, log_hour,
           j->>'logType' AS log_type, j->>'mid' AS mid, j->>'uid' AS uid,
           j->>'appId' AS app_id, j->>'area' AS area, j->>'os' AS os,
           j->>'channel' AS channel, j->>'version' AS version, j->>'eventId' AS event_id,
           CASE WHEN json_type(j->'pageId') IN ('UBIGINT', 'BIGINT') THEN try_cast(j->>'pageId' AS INTEGER) END AS page_id,
           CASE WHEN json_type(j->'nextPageId') IN ('UBIGINT', 'BIGINT') THEN try_cast(j->>'nextPageId' AS INTEGER) END AS next_page_id,
           CASE WHEN json_type(j->'itemId') IN ('UBIGINT', 'BIGINT') THEN try_cast(j->>'itemId' AS BIGINT) END AS item_id,
           CASE WHEN json_type(j->'ts') IN ('UBIGINT', 'BIGINT') THEN try_cast(j->>'ts' AS BIGINT) END AS client_ts
    FROM raw
    WHERE json_type(j) = 'OBJECT'
),
startups AS (SELECT * FROM logs WHERE log_type = 'startup'),
events AS (SELECT * FROM logs WHERE log_type = 'event'),
launches AS (SELECT * FROM startups WHERE coalesce(uid <> '', false)),
first_launch AS (
    SELECT * FROM launches
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY received_ms, msg_id) = 1
)
SELECT log_date AS first_day, lower(trim(channel)) AS channel, count(*) AS new_users
FROM first_launch GROUP BY ALL
