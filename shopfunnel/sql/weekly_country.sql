-- Weekly funnel per cleaned country over the history: sessions of view lines; orders, units, revenue of purchases.
WITH x AS (
  SELECT strftime(CAST(date_trunc('week', strptime(event_date, '%Y%m%d')) AS DATE), '%Y-%m-%d') AS week,
         coalesce(nullif(trim(country, __WS__), ''), '(not set)') AS country, event_name, sk, tid,
         coalesce(i.quantity, 1) AS q, CAST(coalesce(i.item_revenue, 0) AS DECIMAL(18, 6)) AS rev
  FROM (SELECT event_date, event_name, geo.country AS country, ecommerce.transaction_id AS tid, user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS sk, unnest(items) AS i
        FROM site_events WHERE table_suffix BETWEEN '20230403' AND '20251228' AND event_name IN ('view_item', 'purchase'))
)
SELECT week, country,
  count(DISTINCT sk) FILTER (WHERE event_name = 'view_item') AS sessions,
  count(DISTINCT tid) FILTER (WHERE event_name = 'purchase') AS transactions,
  CAST(coalesce(sum(q) FILTER (WHERE event_name = 'purchase'), 0) AS BIGINT) AS units,
  CAST(coalesce(round(sum(rev) FILTER (WHERE event_name = 'purchase'), 2), 0) AS DOUBLE) AS revenue
FROM x GROUP BY week, country
