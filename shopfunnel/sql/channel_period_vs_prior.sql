-- Channel sessions, orders and order revenue of 2025-12-01 .. 2025-12-28 beside 2025-11-03 .. 2025-11-30.
WITH ev AS (
  SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) >= DATE '2025-12-01' AS cur,
         coalesce(session_traffic_source_last_click.cross_channel_campaign.default_channel_group, 'Unassigned') AS channel,
         event_name, ecommerce.transaction_id AS tid, CAST(coalesce(ecommerce.purchase_revenue, 0) AS DECIMAL(18, 6)) AS rev,
         user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS sk
  FROM site_events
  WHERE table_suffix BETWEEN '20251103' AND '20251228' AND event_name IN ('session_start', 'purchase')
)
SELECT channel,
  count(DISTINCT sk) FILTER (WHERE event_name = 'session_start' AND cur) AS sessions,
  count(DISTINCT tid) FILTER (WHERE event_name = 'purchase' AND cur) AS transactions,
  CAST(coalesce(round(sum(rev) FILTER (WHERE event_name = 'purchase' AND cur), 2), 0) AS DOUBLE) AS revenue,
  count(DISTINCT sk) FILTER (WHERE event_name = 'session_start' AND NOT cur) AS sessions_prev,
  count(DISTINCT tid) FILTER (WHERE event_name = 'purchase' AND NOT cur) AS transactions_prev,
  CAST(coalesce(round(sum(rev) FILTER (WHERE event_name = 'purchase' AND NOT cur), 2), 0) AS DOUBLE) AS revenue_prev
FROM ev GROUP BY channel
