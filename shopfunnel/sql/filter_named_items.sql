-- View and purchase lines with a non-empty stripped item name.
SELECT table_suffix, event_name, trim(i.item_name, __WS__) AS item_name
FROM (SELECT table_suffix, event_name, unnest(items) AS i FROM site_events WHERE event_name IN ('view_item', 'purchase'))
WHERE trim(i.item_name, __WS__) <> ''
