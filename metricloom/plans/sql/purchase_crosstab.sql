WITH users AS (
    SELECT * FROM aa_conversion WHERE operating_system IS NOT NULL AND version IS NOT NULL AND purchase IS NOT NULL
),
levels AS (
    SELECT unnest(list(DISTINCT operating_system)) AS operating_system,
        list(DISTINCT version) || [NULL] AS versions, list(DISTINCT purchase) || [NULL] AS purchases
    FROM users
),
grid AS (
    SELECT operating_system, version, unnest(purchases) AS purchase
    FROM (SELECT *, unnest(versions) AS version FROM levels)
),
cells AS (SELECT operating_system, version, purchase, count(*) AS users FROM users GROUP BY ALL),
matches AS (
    SELECT grid.*, users, grid.version IS NULL OR grid.version = cells.version AS in_row,
        grid.purchase IS NULL OR grid.purchase = cells.purchase AS in_column
    FROM grid JOIN cells USING (operating_system)
)
SELECT operating_system, version, purchase, coalesce(sum(users) FILTER (in_row AND in_column), 0)::BIGINT AS n,
    n / sum(users) FILTER (in_row) AS row_share, n / sum(users) AS system_share
FROM matches
GROUP BY operating_system, version, purchase
