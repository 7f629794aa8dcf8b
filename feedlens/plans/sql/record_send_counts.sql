WITH per_key AS (
    SELECT 'pin' AS feed, ind, count(*) AS m FROM clean_pin WHERE ind IS NOT NULL GROUP BY ind
    UNION ALL
    SELECT 'geo', ind, count(*) FROM clean_geo WHERE ind IS NOT NULL GROUP BY ind
    UNION ALL
    SELECT 'user', ind, count(*) FROM clean_user WHERE ind IS NOT NULL GROUP BY ind
)
SELECT feed, m AS times_received, count(*) AS keys FROM per_key GROUP BY feed, m
