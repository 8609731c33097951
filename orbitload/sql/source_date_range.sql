-- Landed feed answers whose window lies inside 2025-06-25 .. 2026-06-30.
SELECT DISTINCT * FROM feed_responses
WHERE window_start >= DATE '2025-06-25' AND window_end <= DATE '2026-06-30'
