-- uses: rates_by_load_day
SELECT * EXCLUDE (day) FROM rates_by_load_day WHERE day = '2026-01-05'
