-- Sessions per day of a device's events, split by pauses of 30 minutes, and their lengths.
WITH events AS (
    SELECT DISTINCT msg_id, received_ms, try_cast(body AS JSON)->>'mid' AS mid
    FROM app_logs
    WHERE json_type(try_cast(body AS JSON)) = 'OBJECT' AND try_cast(body AS JSON)->>'logType' = 'event'
),
opened AS (
    SELECT *, CASE WHEN received_ms - lag(received_ms) OVER (PARTITION BY mid ORDER BY received_ms) < 1800000
                   THEN 0 ELSE 1 END AS opens
    FROM events WHERE mid IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY mid ORDER BY received_ms ROWS UNBOUNDED PRECEDING) AS session
    FROM opened
),
sessions AS (
    SELECT mid, strftime(make_timestamp(min(received_ms) * 1000), '%Y-%m-%d') AS day, count(*) AS events,
           CASE WHEN count(*) > 1 THEN max(received_ms) - min(received_ms) END AS length_ms
    FROM numbered GROUP BY mid, session
)
SELECT day, count(*) AS sessions, count(DISTINCT mid) AS devices, sum(events)::BIGINT AS events,
       sum(events) / count(*) AS events_per_session, count(length_ms) AS timed_sessions,
       quantile_disc(length_ms, 0.5) AS p50_ms, quantile_disc(length_ms, 0.9) AS p90_ms,
       quantile_disc(length_ms, 0.99) AS p99_ms
FROM sessions GROUP BY day
