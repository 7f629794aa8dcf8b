WITH keys AS (
    SELECT "index" AS k, row_number() OVER (ORDER BY "index") - 1 AS ordinal FROM pin_source
), draws AS (
    SELECT d.ordinal AS draw,
           CAST(('0x' || substr(md5('100:' || CAST(d.ordinal AS VARCHAR)), 1, 15)) AS BIGINT)
               % (SELECT count(*) FROM pin_source) AS ordinal
    FROM keys d
), drawn AS (
    SELECT draws.draw, keys.k AS ind FROM draws JOIN keys ON keys.ordinal = draws.ordinal
)
SELECT draw, 'pin' AS feed, ind FROM drawn WHERE ind IN (SELECT "index" FROM pin_source)
UNION ALL
SELECT draw, 'geo', ind FROM drawn WHERE ind IN (SELECT ind FROM geo_source)
UNION ALL
SELECT draw, 'user', ind FROM drawn WHERE ind IN (SELECT ind FROM user_source)
