-- Per week over purchase lines: units (null as 1) and exact revenue (null as 0) rounded to cents.
SELECT strftime(CAST(date_trunc('week', strptime(event_date, '%Y%m%d')) AS DATE), '%Y-%m-%d') AS week,
       CAST(sum(coalesce(i.quantity, 1)) AS BIGINT) AS units,
       CAST(round(sum(CAST(coalesce(i.item_revenue, 0) AS DECIMAL(18, 6))), 2) AS DOUBLE) AS revenue
FROM (SELECT event_date, unnest(items) AS i FROM site_events WHERE event_name = 'purchase')
GROUP BY ALL
