WITH units AS (
    SELECT exp_group, user_id, count(*) FILTER (action = 'like') AS likes,
        count(*) FILTER (action = 'view') AS views, likes / views AS ctr
    FROM feed_actions
    WHERE event_time::DATE BETWEEN DATE '2022-05-17' AND DATE '2022-05-23' AND exp_group IS NOT NULL
    GROUP BY exp_group, user_id
    HAVING views > 0
)
SELECT a.exp_group AS arm_a, b.exp_group AS arm_b, count(DISTINCT a.user_id) AS n_a, count(DISTINCT b.user_id) AS n_b,
    avg((a.likes * b.views > b.likes * a.views)::INTEGER) AS p_greater,
    avg((a.likes * b.views = b.likes * a.views)::INTEGER) AS p_equal
FROM units AS a JOIN units AS b ON a.exp_group != b.exp_group
GROUP BY ALL
