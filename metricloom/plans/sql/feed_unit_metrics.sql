WITH units AS (
    SELECT exp_group, user_id, count(*) FILTER (action = 'like') AS likes,
        count(*) FILTER (action = 'view') AS views, likes / views AS ctr
    FROM feed_actions
    WHERE event_time::DATE BETWEEN DATE '2022-05-24' AND DATE '2022-05-30' AND exp_group IN (1, 2)
    GROUP BY exp_group, user_id
    HAVING views > 0
),
arms AS (SELECT exp_group, sum(likes) / sum(views) AS pooled FROM units GROUP BY ALL)
SELECT exp_group, user_id, likes, views, ctr, (likes + 5 * pooled) / (views + 5) AS smoothed_ctr,
    likes - (SELECT pooled FROM arms WHERE exp_group = 1) * views AS linearized_likes
FROM units JOIN arms USING (exp_group)
