SELECT 'feed_actions' AS log, event_time::DATE AS event_date, count(*) AS log_rows FROM feed_actions GROUP BY ALL
UNION ALL
SELECT 'message_actions', event_time::DATE, count(*) FROM message_actions GROUP BY ALL
