-- The days for which plain files have landed.
SELECT DATE '2026-01-01' + step::INTEGER AS day FROM range(2) AS steps(step)
