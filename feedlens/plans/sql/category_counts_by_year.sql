SELECT CAST(year(g."timestamp") AS INTEGER) AS year, p.category, count(p.category) AS category_count
FROM clean_geo g JOIN clean_pin p ON g.ind = p.ind
WHERE year(g."timestamp") >= 2018
GROUP BY 1, 2
