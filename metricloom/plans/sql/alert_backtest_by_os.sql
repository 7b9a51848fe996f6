WITH events AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS bucket_start, os, user_id, action, false AS is_message
    FROM feed_actions
    UNION ALL
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time), os, user_id, NULL, true FROM message_actions
),
spine AS (
    SELECT unnest(['iOS', 'Android']) AS os, bucket_start
    FROM (SELECT unnest(range(min(bucket_start), max(bucket_start), INTERVAL 15 MINUTE)) AS bucket_start FROM events)
),
buckets AS (
    SELECT os, bucket_start, count(DISTINCT user_id) FILTER (NOT is_message) AS users_feed,
        count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
        coalesce(likes / nullif(views, 0), 0) AS ctr,
        count(DISTINCT user_id) FILTER (is_message) AS users_msg, count(*) FILTER (is_message) AS msgs
    FROM spine LEFT JOIN events USING (os, bucket_start)
    GROUP BY os, bucket_start
),
series AS (UNPIVOT buckets ON users_feed, views, likes, ctr, users_msg, msgs INTO NAME metric VALUE value),
recent AS (
    SELECT *, list_sort(list(value) OVER (in_time ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) AS earlier,
        abs(1 - value / nullif(lag(value) OVER in_time, 0)) AS deviation
    FROM series
    WINDOW in_time AS (PARTITION BY os, metric ORDER BY bucket_start)
),
corridor AS (
    SELECT os, metric, bucket_start, value,
        avg(earlier[2] - 4 * (earlier[4] - earlier[2])) FILTER (len(earlier) = 5) OVER smoothing AS low,
        avg(earlier[4] + 4 * (earlier[4] - earlier[2])) FILTER (len(earlier) = 5) OVER smoothing AS up,
        deviation
    FROM recent
    WINDOW smoothing AS (PARTITION BY os, metric ORDER BY bucket_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT * FROM corridor WHERE value < low - 1e-9 OR value > up + 1e-9
