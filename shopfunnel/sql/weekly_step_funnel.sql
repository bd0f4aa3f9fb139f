-- Per week and cleaned category over the history: distinct sessions reaching each checkout step, and step rates.
WITH x AS (
  SELECT strftime(CAST(date_trunc('week', strptime(event_date, '%Y%m%d')) AS DATE), '%Y-%m-%d') AS week,
         coalesce(nullif(trim(i.item_category, __WS__), ''), '(not set)') AS category, event_name, sk
  FROM (SELECT event_date, event_name, user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS sk, unnest(items) AS i FROM site_events
        WHERE table_suffix BETWEEN '20230403' AND '20251228'
          AND event_name IN ('view_item', 'add_to_cart', 'begin_checkout', 'purchase'))
),
c AS (
  SELECT week, category,
    count(DISTINCT sk) FILTER (WHERE event_name = 'view_item') AS view_sessions,
    count(DISTINCT sk) FILTER (WHERE event_name = 'add_to_cart') AS cart_sessions,
    count(DISTINCT sk) FILTER (WHERE event_name = 'begin_checkout') AS checkout_sessions,
    count(DISTINCT sk) FILTER (WHERE event_name = 'purchase') AS purchase_sessions
  FROM x GROUP BY week, category
)
SELECT *,
  CASE WHEN view_sessions = 0 THEN NULL ELSE cart_sessions / CAST(view_sessions AS DOUBLE) END AS view_to_cart,
  CASE WHEN cart_sessions = 0 THEN NULL ELSE checkout_sessions / CAST(cart_sessions AS DOUBLE) END AS cart_to_checkout,
  CASE WHEN view_sessions = 0 THEN NULL ELSE purchase_sessions / CAST(view_sessions AS DOUBLE) END AS view_to_purchase
FROM c
