-- Daily purchase revenue per focus segment, product range and sub-category, shards 2025-12-01 .. 2025-12-28, positive only.
WITH rules AS (
  SELECT rule_key, position, trim(field, __WS__) AS field, upper(trim(match_value, __WS__)) AS mv FROM focus_rules
),
ev AS (
  SELECT event_date, items FROM site_events
  WHERE table_suffix BETWEEN '20251201' AND '20251228' AND event_name = 'purchase'
),
l AS (SELECT row_number() OVER () AS lid, * FROM (SELECT event_date, unnest(items) AS i FROM ev)),
seg AS (
  SELECT l.lid, arg_min(r.rule_key, r.position) AS segment
  FROM l JOIN rules r
    ON (r.field = 'item_category' AND upper(trim(l.i.item_category, __WS__)) = r.mv)
    OR (r.field = 'item_category2' AND upper(trim(l.i.item_category2, __WS__)) = r.mv)
  GROUP BY l.lid
),
x AS (
  SELECT strftime(strptime(l.event_date, '%Y%m%d'), '%Y-%m-%d') AS day, s.segment,
         coalesce(nullif(trim(l.i.item_brand, __WS__), ''), split_part(trim(l.i.item_name, __WS__), ' ', 1)) AS product_range,
         coalesce(nullif(trim(l.i.item_category2, __WS__), ''), '(not set)') AS subcategory,
         coalesce(l.i.item_revenue, 0) AS rev
  FROM l JOIN seg s ON l.lid = s.lid
)
SELECT day, segment, product_range, subcategory, CAST(round(sum(CAST(rev AS DECIMAL(18, 6))), 2) AS DOUBLE) AS revenue
FROM x GROUP BY day, segment, product_range, subcategory
HAVING round(sum(CAST(rev AS DECIMAL(18, 6))), 2) > 0
