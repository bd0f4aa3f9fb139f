-- Focus segment and label of every raw (item_category, item_category2) pair, with its line count.
WITH rules AS (
  SELECT rule_key, label, position, trim(field, __WS__) AS field, upper(trim(match_value, __WS__)) AS mv FROM focus_rules
),
p AS (
  SELECT i.item_category AS item_category, i.item_category2 AS item_category2, count(*) AS lines
  FROM (SELECT unnest(items) AS i FROM site_events) GROUP BY ALL
),
m AS (
  SELECT p.item_category, p.item_category2, arg_min(r.rule_key, r.position) AS segment, arg_min(r.label, r.position) AS label
  FROM p JOIN rules r
    ON (r.field = 'item_category' AND upper(trim(p.item_category, __WS__)) = r.mv)
    OR (r.field = 'item_category2' AND upper(trim(p.item_category2, __WS__)) = r.mv)
  GROUP BY ALL
)
SELECT p.item_category, p.item_category2, m.segment, m.label, p.lines
FROM p LEFT JOIN m ON p.item_category IS NOT DISTINCT FROM m.item_category AND p.item_category2 IS NOT DISTINCT FROM m.item_category2
