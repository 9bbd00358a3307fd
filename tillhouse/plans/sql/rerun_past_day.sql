-- uses: backfill_days fact_order_items
SELECT * FROM backfill_days WHERE order_date <> '2026-01-02'
UNION ALL
SELECT * FROM fact_order_items WHERE order_date = '2026-01-02'
