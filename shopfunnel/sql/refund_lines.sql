-- Daily negative purchase lines per cleaned sub-category.
WITH l AS (SELECT event_date, unnest(items) AS i FROM site_events WHERE event_name = 'purchase')
SELECT strftime(strptime(event_date, '%Y%m%d'), '%Y-%m-%d') AS day,
       coalesce(nullif(trim(i.item_category2, __WS__), ''), '(not set)') AS subcategory,
       count(*) AS lines, CAST(round(sum(CAST(i.item_revenue AS DECIMAL(18, 6))), 2) AS DOUBLE) AS refund
FROM l WHERE i.item_revenue < 0 GROUP BY ALL
