-- Per event day with copies (rows equal in every column but table_suffix): rows, copy groups, extra copies.
WITH g AS (
  SELECT event_date, count(*) AS n
  FROM site_events
  GROUP BY event_date, event_timestamp, event_name, event_params, user_pseudo_id, user_id, items, ecommerce,
           session_traffic_source_last_click, device, geo
)
SELECT event_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS extra_copies
FROM g GROUP BY event_date HAVING max(n) > 1
