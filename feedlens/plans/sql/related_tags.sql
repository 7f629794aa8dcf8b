WITH tags AS (
    SELECT DISTINCT ind, trim(part, ' ') AS tag
    FROM (SELECT ind, unnest(string_split(tag_list, ',')) AS part FROM clean_pin WHERE ind IS NOT NULL)
    WHERE trim(part, ' ') <> ''
),
posts AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts_together
    FROM tags a JOIN tags b ON a.ind = b.ind AND a.tag < b.tag
    GROUP BY ALL
)
SELECT tag_a, tag_b, posts_together, posts_together / (a.n + b.n - posts_together) AS similarity
FROM pairs JOIN posts a ON a.tag = tag_a JOIN posts b ON b.tag = tag_b
