-- The view_item and purchase events, unchanged.
SELECT * FROM site_events WHERE event_name IN ('view_item', 'purchase')
