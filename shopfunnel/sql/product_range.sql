-- Per distinct (brand, name) of purchase lines: stripped brand if non-empty, else the stripped name's first word.
SELECT DISTINCT i.item_brand AS item_brand, i.item_name AS item_name,
       coalesce(nullif(trim(i.item_brand, __WS__), ''), split_part(trim(i.item_name, __WS__), ' ', 1)) AS product_range
FROM (SELECT unnest(items) AS i FROM site_events WHERE event_name = 'purchase')
