-- Pairs of products that share an order, with their own orders and the lift over chance.
WITH l AS (
  SELECT ecommerce.transaction_id AS o, unnest(items).item_name AS n FROM site_events
  WHERE event_name = 'purchase' AND ecommerce.transaction_id <> '(not set)'
),
b AS (SELECT DISTINCT o, trim(n, __WS__) AS n FROM l WHERE trim(n, __WS__) <> ''),
c AS (SELECT n, count(*) AS orders FROM b GROUP BY n)
SELECT x.n AS item_a, y.n AS item_b, count(*) AS orders_both, any_value(cx.orders) AS orders_a, any_value(cy.orders) AS orders_b,
  count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM b) / (any_value(cx.orders) * any_value(cy.orders)) AS lift
FROM b x JOIN b y ON x.o = y.o AND x.n < y.n JOIN c cx ON cx.n = x.n JOIN c cy ON cy.n = y.n GROUP BY x.n, y.n
