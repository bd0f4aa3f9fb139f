-- Daily segment figures from on-time rows (shard = event day) against all rows, history window; changed rows only.
WITH rules AS (
  SELECT rule_key, position, trim(field, __WS__) AS field, upper(trim(match_value, __WS__)) AS mv FROM focus_rules
),
l AS (
  SELECT row_number() OVER () AS lid, * FROM (
    SELECT table_suffix, event_date, event_name, ecommerce.transaction_id AS tid, user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS sk, unnest(items) AS i
    FROM site_events
    WHERE table_suffix BETWEEN '20230403' AND '20251228' AND event_name IN ('view_item', 'purchase'))
),
seg AS (
  SELECT l.lid, arg_min(r.rule_key, r.position) AS segment
  FROM l JOIN rules r
    ON (r.field = 'item_category' AND upper(trim(l.i.item_category, __WS__)) = r.mv)
    OR (r.field = 'item_category2' AND upper(trim(l.i.item_category2, __WS__)) = r.mv)
  GROUP BY l.lid
),
x AS (
  SELECT strftime(strptime(l.event_date, '%Y%m%d'), '%Y-%m-%d') AS day, s.segment, l.event_name, l.sk, l.tid,
         l.table_suffix = l.event_date AS ot, coalesce(l.i.quantity, 1) AS q, CAST(coalesce(l.i.item_revenue, 0) AS DECIMAL(18, 6)) AS rev
  FROM l JOIN seg s ON l.lid = s.lid
),
a AS (
  SELECT day, segment,
    count(DISTINCT sk) FILTER (WHERE event_name = 'view_item' AND ot) AS s_o,
    count(DISTINCT sk) FILTER (WHERE event_name = 'view_item') AS s_f,
    count(DISTINCT tid) FILTER (WHERE event_name = 'purchase' AND ot) AS t_o,
    count(DISTINCT tid) FILTER (WHERE event_name = 'purchase') AS t_f,
    coalesce(sum(q) FILTER (WHERE event_name = 'purchase' AND ot), 0) AS u_o,
    coalesce(sum(q) FILTER (WHERE event_name = 'purchase'), 0) AS u_f,
    coalesce(round(sum(rev) FILTER (WHERE event_name = 'purchase' AND ot), 2), 0) AS r_o,
    coalesce(round(sum(rev) FILTER (WHERE event_name = 'purchase'), 2), 0) AS r_f
  FROM x GROUP BY day, segment
)
SELECT day, segment, s_o AS sessions_on_time, s_f AS sessions_final, t_o AS transactions_on_time, t_f AS transactions_final,
       CAST(r_o AS DOUBLE) AS revenue_on_time, CAST(r_f AS DOUBLE) AS revenue_final
FROM a WHERE s_o <> s_f OR t_o <> t_f OR u_o <> u_f OR r_o <> r_f
