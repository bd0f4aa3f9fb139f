-- Every event row delivered in shards 20251201 .. 20251228, unchanged.
SELECT * FROM site_events WHERE table_suffix BETWEEN '20251201' AND '20251228'
