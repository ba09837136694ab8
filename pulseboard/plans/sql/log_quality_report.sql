-- Received rows, messages and defects per receive day.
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
per_message AS (SELECT log_date, msg_id, count(*) AS copies, any_value(j) AS j FROM raw GROUP BY ALL),
classified AS (
    SELECT log_date, copies,
           CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'unparsable'
                WHEN j->>'logType' = 'startup' THEN 'startup'
                WHEN j->>'logType' = 'event' THEN 'event'
                ELSE 'unrouted' END AS kind,
           coalesce(json_type(j) = 'OBJECT' AND j->>'logType' IN ('startup', 'event')
                    AND NOT coalesce(j->>'uid' <> '', false), false) AS no_uid
    FROM per_message
)
SELECT log_date, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS messages,
       CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       count(*) FILTER (WHERE kind = 'unparsable') AS unparsable,
       count(*) FILTER (WHERE kind = 'startup') AS startups,
       count(*) FILTER (WHERE kind = 'event') AS events,
       count(*) FILTER (WHERE kind = 'unrouted') AS unrouted,
       count(*) FILTER (WHERE no_uid) AS no_uid
FROM classified GROUP BY log_date
