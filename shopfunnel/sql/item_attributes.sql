-- Per stripped non-empty item name over all view and purchase lines: the most frequent value of each
-- attribute, null counting as a value, ties to the smallest value with null first.
WITH rules AS (
  SELECT rule_key, position, trim(field, __WS__) AS field, upper(trim(match_value, __WS__)) AS mv FROM focus_rules
),
l AS (
  SELECT row_number() OVER () AS lid, * FROM (
    SELECT unnest(items) AS i FROM site_events WHERE event_name IN ('view_item', 'purchase'))
),
seg AS (
  SELECT l.lid, arg_min(r.rule_key, r.position) AS segment
  FROM l JOIN rules r
    ON (r.field = 'item_category' AND upper(trim(l.i.item_category, __WS__)) = r.mv)
    OR (r.field = 'item_category2' AND upper(trim(l.i.item_category2, __WS__)) = r.mv)
  GROUP BY l.lid
),
x AS (
  SELECT trim(l.i.item_name, __WS__) AS nm, l.i.item_id AS a_id,
         coalesce(nullif(trim(l.i.item_category, __WS__), ''), '(not set)') AS a_c,
         coalesce(nullif(trim(l.i.item_category2, __WS__), ''), '(not set)') AS a_c2,
         nullif(trim(l.i.item_brand, __WS__), '') AS a_b, s.segment AS a_k
  FROM l LEFT JOIN seg s ON l.lid = s.lid
  WHERE trim(l.i.item_name, __WS__) <> ''
),
m_id AS (SELECT nm, v FROM (SELECT nm, a_id AS v, row_number() OVER (PARTITION BY nm ORDER BY count(*) DESC, a_id ASC NULLS FIRST) AS rn FROM x GROUP BY nm, a_id) WHERE rn = 1),
m_c AS (SELECT nm, v FROM (SELECT nm, a_c AS v, row_number() OVER (PARTITION BY nm ORDER BY count(*) DESC, a_c ASC NULLS FIRST) AS rn FROM x GROUP BY nm, a_c) WHERE rn = 1),
m_c2 AS (SELECT nm, v FROM (SELECT nm, a_c2 AS v, row_number() OVER (PARTITION BY nm ORDER BY count(*) DESC, a_c2 ASC NULLS FIRST) AS rn FROM x GROUP BY nm, a_c2) WHERE rn = 1),
m_b AS (SELECT nm, v FROM (SELECT nm, a_b AS v, row_number() OVER (PARTITION BY nm ORDER BY count(*) DESC, a_b ASC NULLS FIRST) AS rn FROM x GROUP BY nm, a_b) WHERE rn = 1),
m_k AS (SELECT nm, v FROM (SELECT nm, a_k AS v, row_number() OVER (PARTITION BY nm ORDER BY count(*) DESC, a_k ASC NULLS FIRST) AS rn FROM x GROUP BY nm, a_k) WHERE rn = 1)
SELECT m_id.nm AS item_name, m_id.v AS item_id, m_c.v AS category, m_c2.v AS subcategory, m_b.v AS brand, m_k.v AS segment
FROM m_id JOIN m_c USING (nm) JOIN m_c2 USING (nm) JOIN m_b USING (nm) JOIN m_k USING (nm)
