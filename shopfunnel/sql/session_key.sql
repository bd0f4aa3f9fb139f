-- Per event: user_pseudo_id, '-', first ga_session_id integer; null if either is null.
SELECT table_suffix, event_date, event_name, user_pseudo_id,
       user_pseudo_id || '-' || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_key
FROM site_events
