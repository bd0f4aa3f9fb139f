-- One cleaned row per items element of every event, with its focus segment.
WITH rules AS (
  SELECT rule_key, position, trim(field, __WS__) AS field, upper(trim(match_value, __WS__)) AS mv FROM focus_rules
),
l AS (
  SELECT row_number() OVER () AS lid, * FROM (
    SELECT table_suffix, event_date, event_name, user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS sk, ecommerce.transaction_id AS tid, unnest(items) AS i
    FROM site_events)
),
seg AS (
  SELECT l.lid, arg_min(r.rule_key, r.position) AS segment
  FROM l JOIN rules r
    ON (r.field = 'item_category' AND upper(trim(l.i.item_category, __WS__)) = r.mv)
    OR (r.field = 'item_category2' AND upper(trim(l.i.item_category2, __WS__)) = r.mv)
  GROUP BY l.lid
)
SELECT l.table_suffix, CAST(strptime(l.event_date, '%Y%m%d') AS DATE) AS day, l.event_name, l.sk AS session_key,
       l.tid AS transaction_id, l.i.item_id AS item_id, l.i.item_name AS item_name_raw,
       trim(l.i.item_name, __WS__) AS item_name,
       coalesce(nullif(trim(l.i.item_category, __WS__), ''), '(not set)') AS category,
       coalesce(nullif(trim(l.i.item_category2, __WS__), ''), '(not set)') AS subcategory,
       nullif(trim(l.i.item_brand, __WS__), '') AS brand,
       coalesce(l.i.quantity, 1) AS units, coalesce(l.i.item_revenue, 0) AS revenue, s.segment
FROM l LEFT JOIN seg s ON l.lid = s.lid
