-- Per event: the integer value of the first ga_session_id parameter.
SELECT table_suffix, event_date, event_name,
       list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id
FROM site_events
