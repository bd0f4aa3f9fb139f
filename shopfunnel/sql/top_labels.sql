-- The 40 sub-categories with the most (weekly rounded) revenue over the history, ranked.
WITH ev AS (
  SELECT event_date, event_name, items
  FROM site_events
  WHERE table_suffix BETWEEN '20230403' AND '20251228' AND event_name IN ('view_item', 'purchase')
),
l AS (SELECT event_date, event_name, unnest(items) AS i FROM ev),
x AS (
  SELECT strftime(CAST(date_trunc('week', strptime(event_date, '%Y%m%d')) AS DATE), '%Y-%m-%d') AS week,
         coalesce(nullif(trim(i.item_category2, __WS__), ''), '(not set)') AS label,
         event_name, coalesce(i.item_revenue, 0) AS rev
  FROM l
),
weekly AS (
  SELECT week, label, round(sum(CASE WHEN event_name = 'purchase' THEN CAST(rev AS DECIMAL(18, 6)) END), 2) AS r
  FROM x GROUP BY week, label
),
totals AS (SELECT label, round(sum(coalesce(r, 0)), 2) AS revenue, min(week) AS first_week FROM weekly GROUP BY label),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, first_week ASC, label COLLATE "binary" ASC) AS INTEGER) AS rank,
         label AS subcategory, CAST(revenue AS DOUBLE) AS revenue, first_week
  FROM totals
)
SELECT * FROM ranked WHERE rank <= 40
