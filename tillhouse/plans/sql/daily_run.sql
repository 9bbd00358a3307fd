-- uses: backfill_days
SELECT * FROM backfill_days WHERE order_date = '2026-01-01'
