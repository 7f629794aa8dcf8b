WITH posts AS (
  SELECT DISTINCT p.poster_name, g.ind, g."timestamp" AS posted_at
  FROM clean_geo g JOIN clean_pin p ON g.ind = p.ind
  WHERE g."timestamp" IS NOT NULL AND p.poster_name IS NOT NULL
), gaps AS (
  SELECT *, posted_at - lag(posted_at) OVER (PARTITION BY poster_name ORDER BY posted_at) > INTERVAL 24 HOURS AS begins FROM posts
), numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY poster_name ORDER BY posted_at) AS session FROM gaps
)
SELECT poster_name, min(posted_at) AS session_start, max(posted_at) AS session_end, count(DISTINCT ind) AS posts
FROM numbered GROUP BY poster_name, session
