-- Orders sent as more than one purchase event ('(not set)' counted as one id).
SELECT ecommerce.transaction_id AS transaction_id, count(*) AS purchase_events,
       count(DISTINCT event_timestamp) AS distinct_timestamps, min(event_date) AS first_day, max(event_date) AS last_day,
       CAST(round(sum(CAST(coalesce(ecommerce.purchase_revenue, 0) AS DECIMAL(18, 6))), 2) AS DOUBLE) AS revenue_counted,
       max(ecommerce.purchase_revenue) AS revenue_max
FROM site_events
WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL
GROUP BY ecommerce.transaction_id HAVING count(*) > 1
