WITH actions AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS bucket_start, user_id, action FROM feed_actions
),
spine AS (
    SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 15 MINUTE)) AS bucket_start
    FROM actions
),
buckets AS (
    SELECT bucket_start, count(DISTINCT user_id) AS users_feed,
        count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM spine LEFT JOIN actions USING (bucket_start)
    GROUP BY ALL
),
series AS (UNPIVOT buckets ON users_feed, views, likes INTO NAME metric VALUE value),
recent AS (
    SELECT *, list_sort(list(value) OVER (in_time ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) AS earlier,
        abs(1 - value / nullif(lag(value) OVER in_time, 0)) AS deviation
    FROM series
    WINDOW in_time AS (PARTITION BY metric ORDER BY bucket_start)
),
corridor AS (
    SELECT metric, bucket_start, value,
        avg(earlier[2] - 4 * (earlier[4] - earlier[2])) FILTER (len(earlier) = 5) OVER smoothing AS low,
        avg(earlier[4] + 4 * (earlier[4] - earlier[2])) FILTER (len(earlier) = 5) OVER smoothing AS up,
        deviation
    FROM recent
    WINDOW smoothing AS (PARTITION BY metric ORDER BY bucket_start ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
SELECT * EXCLUDE (deviation), coalesce(value < low OR value > up, false) AS is_outside FROM corridor
