-- One row per changed database row with before and after images as maps.
WITH entries AS (SELECT DISTINCT ON (entry_id) * FROM change_entries),
changes AS (
    SELECT entry_id, executed_ms, schema_name, table_name, event_type,
           unnest(row_data) AS r, unnest(range(len(row_data))) AS row_index
    FROM entries
)
SELECT entry_id, CAST(row_index AS INTEGER) AS row_index, executed_ms,
       strftime(make_timestamp(executed_ms * 1000), '%Y-%m-%d') AS change_date, schema_name, table_name, event_type,
       map_from_entries(list_transform(list_filter(r.before, lambda x, i: x.name IS NOT NULL AND NOT list_contains(list_transform(r.before[1:i - 1], lambda y: y.name), x.name)), lambda x: {'key': x.name, 'value': x.value})) AS before_image,
       map_from_entries(list_transform(list_filter(r.after, lambda x, i: x.name IS NOT NULL AND NOT list_contains(list_transform(r.after[1:i - 1], lambda y: y.name), x.name)), lambda x: {'key': x.name, 'value': x.value})) AS after_image
FROM changes
