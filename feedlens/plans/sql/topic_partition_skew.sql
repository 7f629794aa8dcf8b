WITH messages AS (
    SELECT 'pin' AS topic, topic_partition,
           TRY_CAST(regexp_extract(trim(CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT'
                    THEN value ->> '$.index' END END), '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS INTEGER) AS k
    FROM pin_topic
    UNION ALL
    SELECT 'geo', topic_partition,
           TRY_CAST(regexp_extract(trim(CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT'
                    THEN value ->> '$.ind' END END), '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS INTEGER)
    FROM geo_topic
    UNION ALL
    SELECT 'user', topic_partition,
           TRY_CAST(regexp_extract(trim(CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT'
                    THEN value ->> '$.ind' END END), '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS INTEGER)
    FROM user_topic
), counts AS (
    SELECT topic, topic_partition, count(*) AS messages, count(DISTINCT k) AS distinct_keys
    FROM messages GROUP BY topic, topic_partition
)
SELECT topic, topic_partition, messages, distinct_keys,
       messages / sum(messages) OVER (PARTITION BY topic) AS share
FROM counts
