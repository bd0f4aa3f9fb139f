-- Viewing sessions per calendar month (years pooled) and cleaned category over the history.
WITH ev AS (
  SELECT event_date, items,
         user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS sk
  FROM site_events
  WHERE table_suffix BETWEEN '20230403' AND '20251228' AND event_name = 'view_item'
),
l AS (SELECT event_date, sk, unnest(items) AS i FROM ev)
SELECT CAST(month(strptime(event_date, '%Y%m%d')) AS INTEGER) AS month,
       coalesce(nullif(trim(i.item_category, __WS__), ''), '(not set)') AS category,
       CAST(count(DISTINCT sk) AS BIGINT) AS sessions
FROM l GROUP BY ALL
