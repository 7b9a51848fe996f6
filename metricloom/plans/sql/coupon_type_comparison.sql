WITH types AS (
    SELECT card_nm, count(DISTINCT card_id) AS issued, count(use_dt) AS used,
        round_even(10000 * used / issued, 0) / 100 AS rate_pct,
        round_even(median(use_dt - receive_dt), 0)::BIGINT AS median_days
    FROM coupons
    WHERE card_nm IS NOT NULL
    GROUP BY card_nm
)
SELECT own.card_nm, base.card_nm AS base_nm, 100 * own.rate_pct / nullif(base.rate_pct, 0) AS rate_ratio_pct,
    100 * own.median_days / nullif(base.median_days, 0) AS days_ratio_pct
FROM types AS own JOIN types AS base ON own.card_nm != base.card_nm
