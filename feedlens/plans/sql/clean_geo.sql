-- Typed geo rows from landed geo messages (DuckDB dialect).
SELECT
    TRY_CAST(regexp_extract(trim(j ->> '$.ind'), '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS INTEGER) AS ind,
    j ->> '$.country' AS country,
    struct_pack(
        latitude := CASE WHEN regexp_matches(j ->> '$.latitude', '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                         THEN TRY_CAST(j ->> '$.latitude' AS DOUBLE) END,
        longitude := CASE WHEN regexp_matches(j ->> '$.longitude', '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                          THEN TRY_CAST(j ->> '$.longitude' AS DOUBLE) END
    ) AS coordinates,
    CASE WHEN regexp_matches(j ->> '$.timestamp',
                             '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$')
         THEN TRY_CAST(j ->> '$.timestamp' AS TIMESTAMP) END AS "timestamp"
FROM (
    SELECT CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
    FROM geo_topic
)
