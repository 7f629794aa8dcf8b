SELECT poster_name,
       count(DISTINCT ind) AS posts,
       max(follower_count) AS highest_follower_count,
       count(DISTINCT ind) / (SELECT count(DISTINCT ind) FROM clean_pin) AS post_share
FROM clean_pin
WHERE ind IS NOT NULL
GROUP BY poster_name
