-- Lines of shards 2025-12-15 .. 2025-12-28 tagged current (dated on or after 2025-12-22) or previous.
SELECT table_suffix, CAST(strptime(event_date, '%Y%m%d') AS DATE) AS day, event_name, trim(i.item_name, __WS__) AS item_name,
       CASE WHEN CAST(strptime(event_date, '%Y%m%d') AS DATE) >= DATE '2025-12-22' THEN 'cur' ELSE 'prev' END AS period
FROM (SELECT table_suffix, event_date, event_name, unnest(items) AS i FROM site_events
      WHERE table_suffix BETWEEN '20251215' AND '20251228' AND event_name IN ('view_item', 'purchase'))
