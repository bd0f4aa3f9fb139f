-- Per shard and event name: rows, late rows, span of event days and distinct users.
SELECT table_suffix, event_name, count(*) AS rows,
       count(*) FILTER (WHERE try_strptime(event_date, '%Y%m%d') < try_strptime(table_suffix, '%Y%m%d')) AS late_rows,
       strftime(min(try_strptime(event_date, '%Y%m%d')), '%Y%m%d') AS min_event_date,
       strftime(max(try_strptime(event_date, '%Y%m%d')), '%Y%m%d') AS max_event_date,
       count(DISTINCT user_pseudo_id) AS distinct_users
FROM site_events GROUP BY table_suffix, event_name
