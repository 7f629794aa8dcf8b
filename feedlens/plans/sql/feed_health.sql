WITH messages AS (
    SELECT 'pin' AS topic, topic_partition, topic_offset, value,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok,
           TRY_CAST(regexp_extract(trim(CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT'
                    THEN value ->> '$.index' END END), '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS INTEGER) AS k
    FROM pin_topic
    UNION ALL
    SELECT 'geo', topic_partition, topic_offset, value,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END,
           TRY_CAST(regexp_extract(trim(CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT'
                    THEN value ->> '$.ind' END END), '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS INTEGER)
    FROM geo_topic
    UNION ALL
    SELECT 'user', topic_partition, topic_offset, value,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END,
           TRY_CAST(regexp_extract(trim(CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT'
                    THEN value ->> '$.ind' END END), '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS INTEGER)
    FROM user_topic
)
SELECT topic,
       count(*) AS messages,
       count(*) FILTER (WHERE NOT ok) AS bad_json,
       count(*) FILTER (WHERE k IS NULL) AS null_key,
       count(DISTINCT k) AS distinct_keys,
       count(*) - count(DISTINCT struct_pack(p := topic_partition, o := topic_offset)) AS redelivered
FROM messages
GROUP BY topic
