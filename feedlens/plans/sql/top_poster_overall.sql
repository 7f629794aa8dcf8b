WITH joined AS (
    SELECT g.country, p.poster_name AS pn, p.follower_count
    FROM clean_geo g JOIN clean_pin p ON g.ind = p.ind
)
SELECT country, pn AS postername, follower_count
FROM joined
ORDER BY follower_count DESC NULLS LAST, country ASC NULLS LAST, pn ASC NULLS LAST
LIMIT 1
