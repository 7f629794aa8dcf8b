WITH counts AS (
    SELECT u.age, p.category, count(p.category) AS category_count
    FROM age_bands u JOIN clean_pin p ON u.ind = p.ind
    GROUP BY u.age, p.category
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY age ORDER BY category_count DESC) AS r FROM counts
)
SELECT age, category, category_count FROM ranked WHERE r = 1
