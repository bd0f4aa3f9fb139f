-- Order revenue per month and channel, credited to the first, the last and evenly to all visits of 90 days.
WITH e AS (
  SELECT event_name, event_date, event_timestamp AS ts, user_pseudo_id AS browser, ecommerce.transaction_id AS o,
    user_pseudo_id || '-' || list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS k,
    coalesce(session_traffic_source_last_click.cross_channel_campaign.default_channel_group, 'Unassigned') AS ch,
    coalesce(ecommerce.purchase_revenue, 0) AS rev
  FROM site_events WHERE event_name IN ('purchase', 'session_start')
),
orders AS (
  SELECT * FROM e WHERE event_name = 'purchase' AND o <> '(not set)'
  QUALIFY row_number() OVER (PARTITION BY o ORDER BY ts, rev DESC, browser, event_date, ch) = 1
),
visits AS (
  SELECT * FROM e WHERE event_name = 'session_start' AND k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY ts, ch) = 1
),
touches AS (
  SELECT o.o, o.rev, o.event_date, coalesce(v.ch, o.ch) AS ch,
    row_number() OVER (PARTITION BY o.o ORDER BY v.ts, v.k) AS n, count(*) OVER (PARTITION BY o.o) AS total
  FROM orders o LEFT JOIN visits v ON v.browser = o.browser AND v.ts BETWEEN o.ts - INTERVAL 90 DAY AND o.ts
)
SELECT event_date[1:4] || '-' || event_date[5:6] AS month, ch AS channel, sum(CASE WHEN n = 1 THEN rev ELSE 0 END) AS first_touch,
  sum(CASE WHEN n = total THEN rev ELSE 0 END) AS last_touch, sum(rev / total) AS linear
FROM touches GROUP BY ALL
