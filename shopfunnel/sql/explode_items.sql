-- One row per items element of every event, raw fields.
SELECT table_suffix, event_date, event_name, i.item_id, i.item_name, i.item_brand, i.item_category, i.item_category2,
       i.quantity, i.item_revenue
FROM (SELECT table_suffix, event_date, event_name, unnest(items) AS i FROM site_events)
