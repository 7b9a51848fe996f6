WITH scored AS (
    SELECT row_id, operating_system,
        CASE WHEN operating_system IS NOT NULL AND experiment_variant IN (0, 1) THEN
            -2.4 + 0.38 * experiment_variant
            + CASE operating_system WHEN 'iOS' THEN 0.45 - 0.05 * experiment_variant WHEN 'web' THEN 0.2 ELSE 0 END
        END::DOUBLE AS log_odds,
        1 / (1 + exp(-log_odds)) AS probability
    FROM aa_conversion
)
SELECT *, sum(probability) OVER (PARTITION BY operating_system) AS expected_purchases FROM scored
