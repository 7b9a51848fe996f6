SELECT id, host_id, room_type,
    nullif(regexp_extract(translate(price, '$,', ''), '^-?[0-9]+(\.[0-9]+)?$'), '')::DOUBLE AS price,
    nullif(regexp_extract(review_scores_rating, '^-?[0-9]+(\.[0-9]+)?$'), '')::DOUBLE AS rating,
    string_split(replace(trim(host_verifications, '[]'), '''', ''), ', ') AS verifications,
    experiences_offered, neighbourhood_cleansed,
    try_cast(regexp_extract(first_review, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS first_review
FROM (SELECT DISTINCT * FROM listings)
