-- Every raw item_category with its cleaned label, stripped upper-case form ('ß' as 'SS') and line count.
SELECT i.item_category AS item_category,
       coalesce(nullif(trim(i.item_category, __WS__), ''), '(not set)') AS label,
       upper(replace(trim(i.item_category, __WS__), 'ß', 'SS')) AS rule_form,
       count(*) AS lines
FROM (SELECT unnest(items) AS i FROM site_events) GROUP BY i.item_category
