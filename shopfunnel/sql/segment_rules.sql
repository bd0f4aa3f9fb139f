-- Every items element with the segment of the first focus rule (by position) its fields match.
WITH rules AS (
  SELECT rule_key, position, trim(field, __WS__) AS field, upper(trim(match_value, __WS__)) AS mv FROM focus_rules
),
l AS (SELECT row_number() OVER () AS lid, * FROM (SELECT table_suffix, event_name, unnest(items) AS i FROM site_events)),
seg AS (
  SELECT l.lid, arg_min(r.rule_key, r.position) AS segment
  FROM l JOIN rules r
    ON (r.field = 'item_category' AND upper(trim(l.i.item_category, __WS__)) = r.mv)
    OR (r.field = 'item_category2' AND upper(trim(l.i.item_category2, __WS__)) = r.mv)
  GROUP BY l.lid
)
SELECT l.table_suffix, l.event_name, l.i.item_category AS item_category, l.i.item_category2 AS item_category2, s.segment
FROM l LEFT JOIN seg s ON l.lid = s.lid
