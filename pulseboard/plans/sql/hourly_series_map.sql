-- Sparse hourly series of first-launch users as JSON, latest log day and the day before.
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
report AS (SELECT strftime(make_timestamp(max(received_ms) * 1000), '%Y-%m-%d') AS d FROM app_logs),
first_ms AS (
    SELECT log_date AS day, uid, min(received_ms) AS m FROM launches
    WHERE log_date IN ((SELECT d FROM report), (SELECT strftime(CAST(d AS DATE) - 1, '%Y-%m-%d') FROM report)) GROUP BY ALL
),
hourly AS (SELECT day, strftime(make_timestamp(m * 1000), '%H') AS hour, count(*) AS value FROM first_ms GROUP BY ALL),
which AS (SELECT 'today' AS which, (SELECT d FROM report) AS day UNION ALL SELECT 'yesterday', (SELECT strftime(CAST(d AS DATE) - 1, '%Y-%m-%d') FROM report)),
series AS (SELECT day, CAST(json_group_object(hour, value) AS VARCHAR) AS series FROM hourly GROUP BY day)
SELECT w.which, w.day, coalesce(s.series, '{}') AS series
FROM which w LEFT JOIN series s USING (day)
