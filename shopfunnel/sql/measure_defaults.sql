-- Purchase lines with raw and defaulted measures.
SELECT table_suffix, tid AS transaction_id, i.item_name, i.quantity, coalesce(i.quantity, 1) AS units,
       i.item_revenue, coalesce(i.item_revenue, 0) AS revenue
FROM (SELECT table_suffix, ecommerce.transaction_id AS tid, unnest(items) AS i FROM site_events WHERE event_name = 'purchase')
