-- Array functions on every event: size, first item where one exists, null-safe first item id, first parameter key.
SELECT table_suffix, event_name, CAST(len(items) AS INTEGER) AS items,
       CASE WHEN len(items) > 0 THEN items[1].item_name END AS first_item,
       items[1].item_id AS first_item_id, event_params[1].key AS first_param_key
FROM site_events
