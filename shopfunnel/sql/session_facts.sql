-- One row per session key: span, events, channel, landing page, viewed items, orders and revenue.
WITH e AS (
  SELECT *, user_pseudo_id || '-' || list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_key,
    session_traffic_source_last_click.cross_channel_campaign.default_channel_group AS ch,
    regexp_replace(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '[?#].*$', '', 's') AS page
  FROM site_events
),
viewed AS (
  SELECT session_key, count(DISTINCT i.item_name) AS n
  FROM (SELECT session_key, unnest(items) AS i FROM e WHERE event_name = 'view_item') GROUP BY 1
)
SELECT e.session_key, min(event_timestamp) AS started, max(event_timestamp) AS ended, count(*) AS events,
  coalesce((min({'t': event_timestamp, 'v': ch}) FILTER (ch IS NOT NULL)).v, 'Unassigned') AS channel,
  (min({'t': event_timestamp, 'v': page}) FILTER (page IS NOT NULL)).v AS landing_page,
  coalesce(any_value(viewed.n), 0) AS items_viewed,
  count(DISTINCT ecommerce.transaction_id) FILTER (event_name = 'purchase') AS transactions,
  coalesce(round(sum(ecommerce.purchase_revenue::DECIMAL(18, 6)) FILTER (event_name = 'purchase'), 2), 0)::DOUBLE AS revenue
FROM e LEFT JOIN viewed USING (session_key) WHERE e.session_key IS NOT NULL GROUP BY 1
