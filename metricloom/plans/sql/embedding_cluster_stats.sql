WITH elements AS (
    SELECT label, unnest(embedding)::DOUBLE AS x, unnest(range(64)) AS axis
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
axes AS (SELECT label, axis, count(*) AS n, avg(x) AS mean, var_pop(x) * count(*) AS ss FROM elements GROUP BY ALL)
SELECT label, n, list(mean ORDER BY axis) AS centroid, sum(ss) AS within_ss FROM axes GROUP BY ALL
