WITH disordered AS (
    SELECT topic, greatest(0, epoch_us(max(record_time) OVER (
        PARTITION BY topic, partition_no ORDER BY record_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(record_time)) / 1e6 AS disorder
    FROM topic_records
)
SELECT topic, delay_seconds, count(*) AS records,
       count(*) FILTER (disorder > delay_seconds) AS late_records,
       late_records / records AS late_share, max(disorder) AS max_disorder_seconds
FROM (SELECT *, unnest([0, 5, 30, 60, 300, 3600]) AS delay_seconds FROM disordered)
GROUP BY topic, delay_seconds
