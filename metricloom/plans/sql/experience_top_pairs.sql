SELECT row_number() OVER (ORDER BY count(*) DESC, neighbourhood_cleansed NULLS LAST, experiences_offered)::INTEGER
        AS place,
    neighbourhood_cleansed, experiences_offered, count(*) AS listings
FROM listings
WHERE experiences_offered != 'none'
GROUP BY neighbourhood_cleansed, experiences_offered
QUALIFY place <= 100
