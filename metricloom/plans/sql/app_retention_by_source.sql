WITH visits AS (
    SELECT user_id, event_time, source FROM feed_actions
    UNION ALL
    SELECT user_id, event_time, source FROM message_actions
),
starts AS (
    SELECT user_id, event_time AS started, source
    FROM visits
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, source NULLS LAST) = 1
),
cells AS (
    SELECT starts.source, date_trunc('week', started)::DATE AS cohort,
        ((epoch_us(event_time) - epoch_us(started)) // 604800000000)::INTEGER AS period,
        count(DISTINCT user_id) AS users
    FROM starts JOIN visits USING (user_id)
    GROUP BY ALL
)
SELECT *, users / max(users) FILTER (period = 0) OVER (PARTITION BY source, cohort) AS share
FROM cells
WHERE period <= 15
