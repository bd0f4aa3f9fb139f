-- monthly_sessions over the 104 full weeks 2024-01-01 .. 2025-12-28, with each category share of its month.
WITH ev AS (
  SELECT event_date, items,
         user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS sk
  FROM site_events
  WHERE table_suffix BETWEEN '20240101' AND '20251228' AND event_name = 'view_item'
),
l AS (SELECT event_date, sk, unnest(items) AS i FROM ev),
m AS (
SELECT CAST(month(strptime(event_date, '%Y%m%d')) AS INTEGER) AS month,
       coalesce(nullif(trim(i.item_category, __WS__), ''), '(not set)') AS category,
       CAST(count(DISTINCT sk) AS BIGINT) AS sessions
FROM l GROUP BY ALL
)
SELECT month, category, sessions,
       CASE WHEN sum(sessions) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE sessions / CAST(sum(sessions) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM m
