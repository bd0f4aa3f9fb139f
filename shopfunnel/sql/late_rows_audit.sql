-- Rows delivered in a later shard than their event day, per shard and event day.
SELECT table_suffix, event_date,
       CAST(date_diff('day', try_strptime(event_date, '%Y%m%d'), try_strptime(table_suffix, '%Y%m%d')) AS INTEGER) AS lag_days,
       count(*) AS rows, count(*) FILTER (WHERE event_name = 'purchase') AS purchase_rows
FROM site_events
WHERE try_strptime(event_date, '%Y%m%d') < try_strptime(table_suffix, '%Y%m%d')
GROUP BY table_suffix, event_date
