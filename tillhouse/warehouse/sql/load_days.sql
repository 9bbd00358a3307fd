-- The days that the ready-made runs load.
SELECT DATE '2026-01-01' + step::INTEGER AS day FROM range(5) AS steps(step)
