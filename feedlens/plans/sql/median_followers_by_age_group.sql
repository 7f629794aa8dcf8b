SELECT u.age, CAST(quantile_disc(p.follower_count, 0.5) AS INTEGER) AS median_follower_count
FROM age_bands u JOIN clean_pin p ON u.ind = p.ind
GROUP BY u.age
