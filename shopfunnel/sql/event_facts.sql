-- One row per event: shard, day, Monday of the week, name, session key, order id, channel, order revenue.
SELECT table_suffix, CAST(strptime(event_date, '%Y%m%d') AS DATE) AS day,
       CAST(date_trunc('week', strptime(event_date, '%Y%m%d')) AS DATE) AS week, event_name,
       user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_key,
       ecommerce.transaction_id AS transaction_id,
       coalesce(session_traffic_source_last_click.cross_channel_campaign.default_channel_group, 'Unassigned') AS channel,
       coalesce(ecommerce.purchase_revenue, 0) AS order_revenue
FROM site_events
