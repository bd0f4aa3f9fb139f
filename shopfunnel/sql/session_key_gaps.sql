-- Per event day and defect: events with no user, no session parameter, a non-integer first one, or repeats.
WITH e AS (
  SELECT event_date, user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id') AS m
  FROM site_events
),
f AS (
  SELECT event_date, 'no_user' AS issue FROM e WHERE user_pseudo_id IS NULL
  UNION ALL SELECT event_date, 'no_session_param' FROM e WHERE len(m) = 0
  UNION ALL SELECT event_date, 'session_param_not_int' FROM e WHERE len(m) > 0 AND m[1].value.int_value IS NULL
  UNION ALL SELECT event_date, 'session_param_repeated' FROM e WHERE len(m) > 1
)
SELECT event_date, issue, count(*) AS events FROM f GROUP BY event_date, issue
