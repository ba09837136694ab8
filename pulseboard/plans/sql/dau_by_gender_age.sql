-- Daily active users by profile gender and age band.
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
active AS (SELECT DISTINCT log_date, uid FROM launches),
profiles AS (SELECT CAST(user_id AS VARCHAR) AS uid, gender, birthday FROM shop_users),
joined AS (
    SELECT a.log_date, upper(trim(p.gender)) AS gender,
           (year(CAST(a.log_date AS DATE)) - year(p.birthday) - CASE WHEN month(CAST(a.log_date AS DATE)) < month(p.birthday) OR (month(CAST(a.log_date AS DATE)) = month(p.birthday) AND day(CAST(a.log_date AS DATE)) < day(p.birthday)) THEN 1 ELSE 0 END) AS age
    FROM active a LEFT JOIN profiles p USING (uid)
)
SELECT log_date AS day, gender,
       CASE WHEN age < 20 THEN 'under_20' WHEN age <= 30 THEN '20_30' WHEN age > 30 THEN 'over_30' END AS age_band,
       count(*) AS users
FROM joined GROUP BY ALL
