-- Weekly sessions (session_start), orders and order revenue per cleaned device category and last-click channel.
WITH ev AS (
  SELECT strftime(CAST(date_trunc('week', strptime(event_date, '%Y%m%d')) AS DATE), '%Y-%m-%d') AS week,
         coalesce(nullif(trim(device.category, __WS__), ''), '(not set)') AS device,
         coalesce(session_traffic_source_last_click.cross_channel_campaign.default_channel_group, 'Unassigned') AS channel,
         event_name, ecommerce.transaction_id AS tid, CAST(coalesce(ecommerce.purchase_revenue, 0) AS DECIMAL(18, 6)) AS rev,
         user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS sk
  FROM site_events
  WHERE table_suffix BETWEEN '20230403' AND '20251228' AND event_name IN ('session_start', 'purchase')
)
SELECT week, device, channel,
  count(DISTINCT sk) FILTER (WHERE event_name = 'session_start') AS sessions,
  count(DISTINCT tid) FILTER (WHERE event_name = 'purchase') AS transactions,
  CAST(coalesce(round(sum(rev) FILTER (WHERE event_name = 'purchase'), 2), 0) AS DOUBLE) AS revenue
FROM ev GROUP BY week, device, channel
