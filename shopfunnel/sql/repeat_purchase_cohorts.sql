-- Per week of a browser's first order in any shard, from the history start on: buyers and those with a second order within 4, 8, 12 weeks.
WITH o AS (
  SELECT user_pseudo_id AS u, ecommerce.transaction_id AS tid, min(CAST(strptime(event_date, '%Y%m%d') AS DATE)) AS d
  FROM site_events
  WHERE table_suffix <= '20251228' AND event_name = 'purchase' AND user_pseudo_id IS NOT NULL
    AND ecommerce.transaction_id IS NOT NULL AND ecommerce.transaction_id <> '(not set)'
  GROUP BY ALL
),
f AS (SELECT u, min(d) AS fd FROM o GROUP BY u),
c AS (
  SELECT f.u, f.fd,
         count(*) FILTER (WHERE o.d < f.fd + INTERVAL 28 DAY) AS w28,
         count(*) FILTER (WHERE o.d < f.fd + INTERVAL 56 DAY) AS w56,
         count(*) FILTER (WHERE o.d < f.fd + INTERVAL 84 DAY) AS w84
  FROM o JOIN f USING (u) GROUP BY f.u, f.fd
),
k AS (
  SELECT strftime(CAST(date_trunc('week', fd) AS DATE), '%Y-%m-%d') AS cohort_week, count(*) AS buyers,
         count(*) FILTER (WHERE w28 >= 2) AS repeat_4w, count(*) FILTER (WHERE w56 >= 2) AS repeat_8w,
         count(*) FILTER (WHERE w84 >= 2) AS repeat_12w
  FROM c GROUP BY 1
)
SELECT cohort_week, buyers, repeat_4w, repeat_8w, repeat_12w,
       repeat_4w / CAST(buyers AS DOUBLE) AS repeat_4w_share, repeat_8w / CAST(buyers AS DOUBLE) AS repeat_8w_share,
       repeat_12w / CAST(buyers AS DOUBLE) AS repeat_12w_share
FROM k
WHERE cohort_week >= '2023-04-03'
