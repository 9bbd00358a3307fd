-- uses: snapshot_products silver_orders
-- DuckDB divides decimals as doubles, so the percentage is rounded in whole cents.
SELECT change.* EXCLUDE (old_cents, new_cents),
    (sign(new_cents - old_cents) * 0.01
        * ((abs(new_cents - old_cents) * 20000 + old_cents) // (old_cents * 2))::DECIMAL(30, 0)
    )::DECIMAL(38, 2) AS change_pct,
    (
        SELECT coalesce(sum(quantity), 0)::BIGINT
        FROM silver_orders
        WHERE product_id = change.product_id
            AND order_ts >= changed_at - INTERVAL 14 DAY AND order_ts < changed_at
    ) AS units_before,
    (
        SELECT coalesce(sum(quantity), 0)::BIGINT
        FROM silver_orders
        WHERE product_id = change.product_id
            AND order_ts >= changed_at AND order_ts < changed_at + INTERVAL 14 DAY
    ) AS units_after
FROM (
    SELECT product_id, later.valid_from AS changed_at, later.currency_code,
        earlier.unit_price AS old_price, later.unit_price AS new_price,
        (old_price::DECIMAL(28, 2) * 100)::HUGEINT AS old_cents,
        (new_price::DECIMAL(28, 2) * 100)::HUGEINT AS new_cents
    FROM snapshot_products AS earlier JOIN snapshot_products AS later USING (product_id)
    WHERE earlier.valid_to = later.valid_from AND old_price <> new_price
        AND earlier.currency_code IS NOT DISTINCT FROM later.currency_code
) AS change
