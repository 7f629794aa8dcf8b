WITH counts AS (
    SELECT g.country, p.category, count(p.category) AS n
    FROM clean_geo g JOIN clean_pin p ON g.ind = p.ind
    GROUP BY g.country, p.category
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY country ORDER BY n DESC) AS r FROM counts
)
SELECT country, category FROM ranked WHERE r = 1
