-- Conditional functions on purchase events.
SELECT table_suffix, ecommerce.transaction_id AS transaction_id,
       coalesce(ecommerce.purchase_revenue, 0) AS revenue_or_zero,
       nullif(ecommerce.transaction_id, '(not set)') AS order_id,
       CASE WHEN ecommerce.purchase_revenue IS NULL THEN 'missing' WHEN ecommerce.purchase_revenue < 0 THEN 'refund'
            WHEN ecommerce.purchase_revenue >= 100 THEN 'large' ELSE 'regular' END AS size,
       CAST(round(CAST(coalesce(ecommerce.purchase_revenue, 0) / 3 AS DECIMAL(18, 6)), 2) AS DOUBLE) AS third
FROM site_events WHERE event_name = 'purchase'
