-- Item labels differing only by case or surrounding white space. Upper-casing follows full Unicode
-- case mapping; the only multi-letter mapping in these labels, 'ß' to 'SS', is spelled out.
WITH i AS (SELECT unnest(items) AS i FROM site_events),
v AS (
  SELECT 'item_category' AS field, i.item_category AS value FROM i
  UNION ALL SELECT 'item_category2', i.item_category2 FROM i
  UNION ALL SELECT 'item_brand', i.item_brand FROM i
),
c AS (
  SELECT field, value, upper(replace(trim(value, __WS__), 'ß', 'SS')) AS canonical
  FROM v WHERE value IS NOT NULL
)
SELECT field, canonical, list_sort(list(DISTINCT value)) AS variants, count(*) AS lines
FROM c WHERE canonical <> ''
GROUP BY field, canonical HAVING count(DISTINCT value) >= 2
