-- Per week over all view and purchase lines: exact distinct sessions, raw item names and order ids.
SELECT strftime(CAST(date_trunc('week', strptime(event_date, '%Y%m%d')) AS DATE), '%Y-%m-%d') AS week,
       count(DISTINCT sk) AS sessions, count(DISTINCT i.item_name) AS item_names, count(DISTINCT tid) AS transactions
FROM (SELECT event_date, user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS sk, ecommerce.transaction_id AS tid, unnest(items) AS i
      FROM site_events WHERE event_name IN ('view_item', 'purchase'))
GROUP BY ALL
