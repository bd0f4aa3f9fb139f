-- String functions on every distinct (item_name, item_brand) pair.
WITH p AS (SELECT i.item_name AS item_name, i.item_brand AS item_brand, count(*) AS lines
           FROM (SELECT unnest(items) AS i FROM site_events) GROUP BY ALL)
SELECT item_name, item_brand, trim(item_name, __WS__) AS stripped,
       upper(replace(trim(item_name, __WS__), 'ß', 'SS')) AS upper,
       trim(item_name, __WS__) || ' / ' || coalesce(trim(item_brand, __WS__), '') AS joined,
       CAST(lines AS VARCHAR) AS lines_text,
       string_split(trim(item_name, __WS__), ' ')[1] AS first_word
FROM p
