WITH dated AS (
    SELECT exp_group, user_id, event_time, event_time::DATE - DATE '2022-05-24' AS day, floor(day / 7)::INT AS week
    FROM feed_actions
), span AS (
    SELECT min(day) AS first_day, max(day) AS last_day FROM dated
), moments AS (
    SELECT DISTINCT * FROM dated WHERE exp_group IS NOT NULL
), unit_weeks AS (
    SELECT exp_group, user_id, week, count(DISTINCT day) AS days FROM moments GROUP BY ALL
), audience AS (
    SELECT this.exp_group, this.week, count(*) AS wau, sum(this.days) AS days, count(next.week) AS back
    FROM unit_weeks AS this
    LEFT JOIN unit_weeks AS next
        ON (next.exp_group, next.user_id, next.week) = (this.exp_group, this.user_id, this.week + 1)
    GROUP BY ALL
), pauses AS (
    SELECT *, epoch_us(event_time) - epoch_us(lag(event_time) OVER in_time) AS pause
    FROM moments WINDOW in_time AS (PARTITION BY exp_group, user_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY exp_group, user_id ORDER BY event_time) AS visit
    FROM pauses
), visits AS (
    SELECT exp_group, min(week) AS week, (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS seconds
    FROM numbered GROUP BY exp_group, user_id, visit
), weekly_visits AS (
    SELECT exp_group, week, count(*) AS sessions, avg(seconds) AS mean_session_seconds FROM visits GROUP BY ALL
)
SELECT exp_group, week,
    CASE WHEN week < 0 THEN 'before' WHEN week = 0 THEN 'during' ELSE 'after' END AS phase,
    wau,
    days / (least(7 * week + 6, last_day) - greatest(7 * week, first_day) + 1) AS mean_dau,
    CASE WHEN 7 * week + 13 < last_day THEN back / wau END AS retention,
    coalesce(sessions, 0) AS sessions,
    mean_session_seconds
FROM audience LEFT JOIN weekly_visits USING (exp_group, week), span
