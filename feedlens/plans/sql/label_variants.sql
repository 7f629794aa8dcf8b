WITH labels AS (
    SELECT 'category' AS field, category AS variant FROM clean_pin WHERE category IS NOT NULL
    UNION ALL
    SELECT 'country', country FROM clean_geo WHERE country IS NOT NULL
), counts AS (
    SELECT field, variant, lower(trim(variant)) AS canonical, count(*) AS messages
    FROM labels GROUP BY field, variant
)
SELECT field, canonical, variant, messages
FROM counts
WHERE (field, canonical) IN (
    SELECT field, canonical FROM counts GROUP BY field, canonical HAVING count(*) > 1
)
