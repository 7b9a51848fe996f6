WITH actions AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS bucket_start, user_id, action FROM feed_actions
),
spine AS (
    SELECT unnest(range(min(bucket_start), max(bucket_start), INTERVAL 15 MINUTE)) AS bucket_start
    FROM actions
),
buckets AS (
    SELECT bucket_start, count(DISTINCT user_id) AS users_feed,
        count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM spine LEFT JOIN actions USING (bucket_start)
    GROUP BY ALL
),
series AS (UNPIVOT buckets ON users_feed, views, likes INTO NAME metric VALUE value)
SELECT metric, bucket_start, strftime(bucket_start, '%H:%M') AS slot, value,
    lag(value, 96) OVER (PARTITION BY metric ORDER BY bucket_start) AS day_ago,
    (value - day_ago) / nullif(day_ago, 0) AS change
FROM series
