WITH posts AS (
  SELECT DISTINCT g.ind, p.poster_name, g."timestamp", p.follower_count
  FROM clean_geo g JOIN clean_pin p ON g.ind = p.ind
  WHERE g."timestamp" IS NOT NULL AND p.poster_name IS NOT NULL
), known AS (
  SELECT poster_name, "timestamp" AS at, max(follower_count) AS followers
  FROM posts WHERE follower_count IS NOT NULL GROUP BY ALL
)
SELECT ind, p.poster_name, "timestamp", follower_count, followers AS followers_before,
  CAST(follower_count AS BIGINT) - followers AS growth
FROM posts p ASOF LEFT JOIN known k ON p.poster_name = k.poster_name AND p."timestamp" > k.at
