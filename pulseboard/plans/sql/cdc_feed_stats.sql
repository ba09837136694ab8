-- Entries, changed rows, empty entries and redeliveries per day, database, table, statement.
WITH per_entry AS (
    SELECT strftime(make_timestamp(executed_ms * 1000), '%Y-%m-%d') AS change_date, entry_type, schema_name, table_name, event_type,
           entry_id, count(*) AS copies, max(len(row_data)) AS n
    FROM change_entries GROUP BY ALL
)
SELECT change_date, entry_type, schema_name, table_name, event_type, count(*) AS entries,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS changed_rows,
       count(*) FILTER (WHERE entry_type = 'ROWDATA' AND n = 0) AS empty_entries,
       CAST(sum(copies) - count(*) AS BIGINT) AS redelivered
FROM per_entry GROUP BY ALL
