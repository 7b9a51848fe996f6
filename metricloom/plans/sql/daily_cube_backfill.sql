WITH contributions AS (
    SELECT event_time, user_id, gender, age, os, action AS feed_action, NULL AS direction, NULL::BIGINT AS peer
    FROM feed_actions
    UNION ALL
    SELECT event_time, user_id, gender, age, os, NULL, 'sent', receiver_id FROM message_actions
    UNION ALL
    SELECT event_time, receiver_id, NULL, NULL, NULL, NULL, 'received', user_id FROM message_actions
    WHERE receiver_id IS NOT NULL
),
user_days AS (
    SELECT event_time::DATE AS event_date, user_id, min(gender) AS gender, min(age) AS age, min(os) AS os,
        count(*) FILTER (feed_action = 'view') AS views,
        count(*) FILTER (feed_action = 'like') AS likes,
        count(*) FILTER (direction = 'received') AS messages_received,
        count(*) FILTER (direction = 'sent') AS messages_sent,
        count(DISTINCT peer) FILTER (direction = 'received') AS users_received,
        count(DISTINCT peer) FILTER (direction = 'sent') AS users_sent
    FROM contributions
    GROUP BY ALL
)
SELECT event_date, dimension,
    CASE dimension WHEN 'gender' THEN gender::VARCHAR WHEN 'age' THEN age::VARCHAR ELSE os END AS dimension_value,
    sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
    sum(messages_received)::BIGINT AS messages_received, sum(messages_sent)::BIGINT AS messages_sent,
    sum(users_received)::BIGINT AS users_received, sum(users_sent)::BIGINT AS users_sent
FROM (SELECT *, unnest(['gender', 'age', 'os']) AS dimension FROM user_days)
GROUP BY ALL
