-- Per shard value read: rows, rows kept and rows quarantined (an invalid yyyyMMdd event_date or
-- table_suffix, or a null or blank event_name).
WITH v AS (
  SELECT table_suffix,
         coalesce(regexp_full_match(table_suffix, '[0-9]{8}') AND try_strptime(table_suffix, '%Y%m%d') IS NOT NULL
                  AND regexp_full_match(event_date, '[0-9]{8}') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
                  AND trim(event_name, __WS__) <> '', false) AS ok
  FROM site_events
)
SELECT table_suffix, count(*) AS rows_read, count(*) FILTER (WHERE ok) AS rows_kept,
       count(*) FILTER (WHERE NOT ok) AS rows_quarantined
FROM v GROUP BY table_suffix
