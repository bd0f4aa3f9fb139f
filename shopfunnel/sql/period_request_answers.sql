-- Every distinct dashboard request resolved to its period and prior period, with funnel totals of both.
WITH rules AS (
  SELECT rule_key, position, trim(field, __WS__) AS field, upper(trim(match_value, __WS__)) AS mv FROM focus_rules
),
r0 AS (
  SELECT DISTINCT request_id, requested_at, tab, preset, range_from, range_to FROM period_requests
),
r1 AS (
  SELECT request_id, tab, range_from, range_to,
         coalesce(lower(trim(preset, __WS__)), 'last_week') AS p,
         CAST(date_trunc('week', CAST(timezone('UTC', requested_at) AS DATE)) AS DATE) AS monday
  FROM r0
),
r2 AS (
  SELECT request_id, tab,
    CASE WHEN p = 'custom' THEN least(range_from, range_to)
         ELSE CAST(monday - INTERVAL (7 * CASE p WHEN 'last_week' THEN 1 WHEN 'last_4_weeks' THEN 4
                                               WHEN 'last_13_weeks' THEN 13 WHEN 'last_26_weeks' THEN 26 END) DAY AS DATE) END AS ps,
    CASE WHEN p = 'custom' THEN greatest(range_from, range_to) ELSE CAST(monday - INTERVAL 1 DAY AS DATE) END AS pe
  FROM r1
  WHERE (p = 'custom' AND range_from IS NOT NULL AND range_to IS NOT NULL)
     OR p IN ('last_week', 'last_4_weeks', 'last_13_weeks', 'last_26_weeks')
),
req AS (
  SELECT request_id, tab, ps, pe, CAST(ps - INTERVAL (date_diff('day', ps, pe) + 1) DAY AS DATE) AS qs,
         CAST(ps - INTERVAL 1 DAY AS DATE) AS qe,
         CASE WHEN tab IN (SELECT rule_key FROM rules) THEN tab END AS seg_tab
  FROM r2
),
l AS (
  SELECT row_number() OVER () AS lid, * FROM (
    SELECT CAST(strptime(table_suffix, '%Y%m%d') AS DATE) AS sd, CAST(strptime(event_date, '%Y%m%d') AS DATE) AS d,
           event_name, ecommerce.transaction_id AS tid, user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS sk, unnest(items) AS i
    FROM site_events WHERE event_name IN ('view_item', 'purchase'))
),
seg AS (
  SELECT l.lid, arg_min(r.rule_key, r.position) AS segment
  FROM l JOIN rules r
    ON (r.field = 'item_category' AND upper(trim(l.i.item_category, __WS__)) = r.mv)
    OR (r.field = 'item_category2' AND upper(trim(l.i.item_category2, __WS__)) = r.mv)
  GROUP BY l.lid
),
x AS (
  SELECT l.sd, l.d, l.event_name, l.sk, l.tid, coalesce(l.i.quantity, 1) AS q,
         CAST(coalesce(l.i.item_revenue, 0) AS DECIMAL(18, 6)) AS rev, s.segment
  FROM l LEFT JOIN seg s ON l.lid = s.lid
),
j AS (
  SELECT req.request_id, x.*, x.d >= req.ps AS cur
  FROM req JOIN x ON x.sd BETWEEN req.qs AND req.pe AND (req.seg_tab IS NULL OR x.segment = req.seg_tab)
),
a AS (
  SELECT request_id,
    count(DISTINCT sk) FILTER (WHERE event_name = 'view_item' AND cur) AS s,
    count(DISTINCT tid) FILTER (WHERE event_name = 'purchase' AND cur) AS t,
    coalesce(sum(q) FILTER (WHERE event_name = 'purchase' AND cur), 0) AS u,
    coalesce(round(sum(rev) FILTER (WHERE event_name = 'purchase' AND cur), 2), 0) AS r,
    count(DISTINCT sk) FILTER (WHERE event_name = 'view_item' AND NOT cur) AS sp,
    count(DISTINCT tid) FILTER (WHERE event_name = 'purchase' AND NOT cur) AS tp,
    coalesce(sum(q) FILTER (WHERE event_name = 'purchase' AND NOT cur), 0) AS up,
    coalesce(round(sum(rev) FILTER (WHERE event_name = 'purchase' AND NOT cur), 2), 0) AS rp
  FROM j GROUP BY request_id
)
SELECT req.request_id, req.ps AS period_start, req.pe AS period_end, req.qs AS prior_start, req.qe AS prior_end,
       coalesce(a.s, 0) AS sessions, coalesce(a.t, 0) AS transactions, CAST(coalesce(a.u, 0) AS BIGINT) AS units,
       CAST(coalesce(a.r, 0) AS DOUBLE) AS revenue, coalesce(a.sp, 0) AS sessions_prev, coalesce(a.tp, 0) AS transactions_prev,
       CAST(coalesce(a.up, 0) AS BIGINT) AS units_prev, CAST(coalesce(a.rp, 0) AS DOUBLE) AS revenue_prev
FROM req LEFT JOIN a ON req.request_id = a.request_id
