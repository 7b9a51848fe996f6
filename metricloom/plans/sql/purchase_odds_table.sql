WITH cells AS (
    SELECT operating_system, experiment_variant, count(*) FILTER (purchase = 1) AS bought,
        count(*) FILTER (purchase = 0) AS not_bought, bought / nullif(not_bought, 0) AS odds
    FROM aa_conversion
    WHERE experiment_variant IN (0, 1) AND purchase IN (0, 1) AND operating_system IS NOT NULL
    GROUP BY operating_system, experiment_variant
)
SELECT *, ln(nullif(odds, 0)) AS log_odds, row_number() OVER in_order = 1 AS is_base,
    odds / nullif(first_value(odds) OVER in_order, 0) AS odds_ratio
FROM cells
WINDOW in_order AS (ORDER BY operating_system, experiment_variant)
