-- The two-week item pivot kept to active items: current sessions, current revenue or previous revenue above 0.
SELECT * FROM __SQL:period_pivot__ WHERE sessions > 0 OR revenue > 0 OR revenue_prev > 0
