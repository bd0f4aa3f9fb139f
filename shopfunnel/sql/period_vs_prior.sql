-- Category funnel of 2025-12-01 .. 2025-12-28 beside 2025-11-03 .. 2025-11-30, with relative changes.
WITH ev AS (
  SELECT event_date, event_name, ecommerce.transaction_id AS tid, items, user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS sk
  FROM site_events
  WHERE table_suffix BETWEEN '20251103' AND '20251228' AND event_name IN ('view_item', 'purchase')
),
x AS (
  SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) >= DATE '2025-12-01' AS cur,
         coalesce(nullif(trim(i.item_category, __WS__), ''), '(not set)') AS label, event_name, sk, tid,
         coalesce(i.quantity, 1) AS q, CAST(coalesce(i.item_revenue, 0) AS DECIMAL(18, 6)) AS rev
  FROM (SELECT event_date, event_name, tid, sk, unnest(items) AS i FROM ev)
),
a AS (
  SELECT label,
    count(DISTINCT sk) FILTER (WHERE event_name = 'view_item' AND cur) AS s,
    count(DISTINCT tid) FILTER (WHERE event_name = 'purchase' AND cur) AS t,
    coalesce(sum(q) FILTER (WHERE event_name = 'purchase' AND cur), 0) AS u,
    coalesce(round(sum(rev) FILTER (WHERE event_name = 'purchase' AND cur), 2), 0) AS r,
    count(DISTINCT sk) FILTER (WHERE event_name = 'view_item' AND NOT cur) AS sp,
    count(DISTINCT tid) FILTER (WHERE event_name = 'purchase' AND NOT cur) AS tp,
    coalesce(sum(q) FILTER (WHERE event_name = 'purchase' AND NOT cur), 0) AS up,
    coalesce(round(sum(rev) FILTER (WHERE event_name = 'purchase' AND NOT cur), 2), 0) AS rp
  FROM x GROUP BY label
)
SELECT label AS category, s AS sessions, t AS transactions, CAST(u AS BIGINT) AS units, CAST(r AS DOUBLE) AS revenue,
       sp AS sessions_prev, tp AS transactions_prev, CAST(up AS BIGINT) AS units_prev, CAST(rp AS DOUBLE) AS revenue_prev,
       CASE WHEN sp = 0 THEN NULL ELSE (s - sp) / CAST(sp AS DOUBLE) END AS sessions_change,
       CASE WHEN rp = 0 THEN NULL ELSE CAST(r - rp AS DOUBLE) / CAST(rp AS DOUBLE) END AS revenue_change
FROM a
