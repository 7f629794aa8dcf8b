SELECT u.age, CAST(year(u.date_joined) AS INTEGER) AS year,
       CAST(quantile_disc(p.follower_count, 0.5) AS INTEGER) AS median_follower_count
FROM age_bands u JOIN clean_pin p ON u.ind = p.ind
WHERE year(u.date_joined) BETWEEN 2015 AND 2020
GROUP BY 1, 2
