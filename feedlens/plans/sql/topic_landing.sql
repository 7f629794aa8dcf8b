SELECT topic, topic_partition, value
FROM (
    SELECT DISTINCT 'pin' AS topic, topic_partition, topic_offset, value FROM pin_topic WHERE value <> ''
    UNION ALL
    SELECT DISTINCT 'geo', topic_partition, topic_offset, value FROM geo_topic WHERE value <> ''
    UNION ALL
    SELECT DISTINCT 'user', topic_partition, topic_offset, value FROM user_topic WHERE value <> ''
)
