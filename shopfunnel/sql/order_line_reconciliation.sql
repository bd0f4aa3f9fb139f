-- Per order (null and '(not set)' ids left out): order-level revenue against the sum of its line revenues.
WITH e AS (
  SELECT ecommerce.transaction_id AS tid, CAST(coalesce(ecommerce.purchase_revenue, 0) AS DECIMAL(18, 6)) AS o,
         coalesce(list_sum(list_transform(items, lambda i: CAST(coalesce(i.item_revenue, 0) AS DECIMAL(18, 6)))), 0) AS li
  FROM site_events
  WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL AND ecommerce.transaction_id <> '(not set)'
)
SELECT tid AS transaction_id, count(*) AS purchase_events, CAST(round(sum(o), 2) AS DOUBLE) AS order_revenue,
       CAST(round(sum(li), 2) AS DOUBLE) AS line_revenue, CAST(round(sum(o) - sum(li), 2) AS DOUBLE) AS difference
FROM e GROUP BY tid
