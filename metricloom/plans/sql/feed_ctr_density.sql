WITH units AS (
    SELECT exp_group, user_id, count(*) FILTER (action = 'like') AS likes,
        count(*) FILTER (action = 'view') AS views, likes / views AS ctr
    FROM feed_actions
    WHERE event_time::DATE BETWEEN DATE '2022-05-24' AND DATE '2022-05-30' AND exp_group IS NOT NULL
    GROUP BY exp_group, user_id
    HAVING views > 0
),
grid AS (
    SELECT exp_group, stddev_samp(ctr) * pow(count(*), -0.2) AS bandwidth, unnest(range(101))::INTEGER AS grid_point
    FROM units
    GROUP BY exp_group
    HAVING min(ctr) < max(ctr)
)
SELECT exp_group, grid_point, grid_point / 100 AS x, bandwidth,
    avg(exp(-pow((grid_point / 100 - ctr) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
FROM grid JOIN units USING (exp_group)
GROUP BY exp_group, grid_point, bandwidth
