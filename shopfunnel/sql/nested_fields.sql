-- Per event: order id, order revenue and channel out of their structs, raw and defaulted.
SELECT table_suffix, event_name, ecommerce.transaction_id AS transaction_id, ecommerce.purchase_revenue AS purchase_revenue,
       coalesce(ecommerce.purchase_revenue, 0) AS order_revenue,
       session_traffic_source_last_click.cross_channel_campaign.default_channel_group AS channel_group,
       coalesce(session_traffic_source_last_click.cross_channel_campaign.default_channel_group, 'Unassigned') AS channel
FROM site_events
