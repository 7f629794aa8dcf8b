WITH joined AS (
    SELECT g.country, p.poster_name AS pn, p.follower_count
    FROM clean_geo g JOIN clean_pin p ON g.ind = p.ind
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY country ORDER BY follower_count DESC NULLS LAST) AS r FROM joined
)
SELECT DISTINCT country, pn, follower_count FROM ranked WHERE r = 1
