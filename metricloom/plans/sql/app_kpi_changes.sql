WITH events AS (
    SELECT event_time::DATE AS event_date, user_id, os, post_id, action, false AS is_message FROM feed_actions
    UNION ALL
    SELECT event_time::DATE, user_id, os, NULL, NULL, true FROM message_actions
),
days AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date FROM events
),
history AS (
    SELECT event_date,
        count(DISTINCT user_id) FILTER (NOT is_message) AS users_feed, count(DISTINCT post_id) AS posts,
        count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
        100 * likes / nullif(views, 0) AS ctr, likes / nullif(users_feed, 0) AS lpu,
        count(DISTINCT user_id) FILTER (is_message) AS users_msg, count(*) FILTER (is_message) AS msgs,
        msgs / nullif(users_msg, 0) AS mpu, views + likes + msgs AS events_app, count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (os = 'iOS') AS users_ios,
        count(DISTINCT user_id) FILTER (os = 'Android') AS users_android,
        count(DISTINCT user_id) FILTER (event_date = first_date) AS new_users
    FROM days
    LEFT JOIN (SELECT *, min(event_date) OVER (PARTITION BY user_id) AS first_date FROM events) USING (event_date)
    GROUP BY event_date
),
series AS (SELECT * FROM history UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE event_date))))
SELECT event_date, metric, value, value / nullif(lag(value) OVER in_time, 0) - 1 AS change_1d,
    value / nullif(lag(value, 7) OVER in_time, 0) - 1 AS change_7d
FROM series
WINDOW in_time AS (PARTITION BY metric ORDER BY event_date)
