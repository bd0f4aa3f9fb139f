-- Per stripped item name over shards 2025-12-15 .. 2025-12-28: measures of the week from 2025-12-22 and of the week before.
WITH x AS (
  SELECT trim(i.item_name, __WS__) AS nm, CAST(strptime(event_date, '%Y%m%d') AS DATE) >= DATE '2025-12-22' AS cur,
         event_name, sk, tid, coalesce(i.quantity, 1) AS q, CAST(coalesce(i.item_revenue, 0) AS DECIMAL(18, 6)) AS rev
  FROM (SELECT event_date, event_name, ecommerce.transaction_id AS tid, user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS sk, unnest(items) AS i
        FROM site_events WHERE table_suffix BETWEEN '20251215' AND '20251228' AND event_name IN ('view_item', 'purchase'))
  WHERE trim(i.item_name, __WS__) <> ''
)
SELECT nm AS item_name,
  count(DISTINCT sk) FILTER (WHERE event_name = 'view_item' AND cur) AS sessions,
  count(DISTINCT tid) FILTER (WHERE event_name = 'purchase' AND cur) AS transactions,
  CAST(coalesce(sum(q) FILTER (WHERE event_name = 'purchase' AND cur), 0) AS BIGINT) AS units,
  CAST(coalesce(round(sum(rev) FILTER (WHERE event_name = 'purchase' AND cur), 2), 0) AS DOUBLE) AS revenue,
  count(DISTINCT sk) FILTER (WHERE event_name = 'view_item' AND NOT cur) AS sessions_prev,
  count(DISTINCT tid) FILTER (WHERE event_name = 'purchase' AND NOT cur) AS transactions_prev,
  CAST(coalesce(sum(q) FILTER (WHERE event_name = 'purchase' AND NOT cur), 0) AS BIGINT) AS units_prev,
  CAST(coalesce(round(sum(rev) FILTER (WHERE event_name = 'purchase' AND NOT cur), 2), 0) AS DOUBLE) AS revenue_prev
FROM x GROUP BY nm
