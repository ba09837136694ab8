-- Cohort retention 1 to 7 days after the first launch.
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
cohorts AS (SELECT uid, strftime(make_timestamp(min(received_ms) * 1000), '%Y-%m-%d') AS cohort_day FROM launches GROUP BY uid),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day),
last_day AS (SELECT CAST(max(log_date) AS DATE) AS d FROM launches),
grid AS (
    SELECT cohort_day, cohort_size, k AS day_offset
    FROM sizes, range(1, 8) t(k)
    WHERE CAST(cohort_day AS DATE) + CAST(k AS INTEGER) <= (SELECT d FROM last_day)
),
active AS (SELECT DISTINCT log_date, uid FROM launches),
returned AS (
    SELECT c.cohort_day, date_diff('day', CAST(c.cohort_day AS DATE), CAST(a.log_date AS DATE)) AS day_offset,
           count(*) AS retained
    FROM active a JOIN cohorts c USING (uid)
    GROUP BY ALL
)
SELECT g.cohort_day, CAST(g.day_offset AS INTEGER) AS day_offset, g.cohort_size,
       CAST(coalesce(r.retained, 0) AS BIGINT) AS retained,
       CAST(coalesce(r.retained, 0) AS DOUBLE) / g.cohort_size AS rate
FROM grid g LEFT JOIN returned r ON r.cohort_day = g.cohort_day AND r.day_offset = g.day_offset
