-- The report windows as of 2025-12-31 with the rows each selects.
WITH w(name, first_shard, last_shard) AS (VALUES
  ('history', '20230403', '20251228'), ('current_week', '20251222', '20251228'), ('previous_week', '20251215', '20251221'),
  ('items_two_weeks', '20251215', '20251228'), ('breakdown_28_days', '20251201', '20251228'), ('channels_14_days', '20251215', '20251228'))
SELECT w.name AS "window", w.first_shard, w.last_shard,
       (SELECT count(*) FROM site_events e WHERE e.table_suffix BETWEEN w.first_shard AND w.last_shard) AS rows
FROM w
