WITH compared AS (
    SELECT *, (epoch_us(max(record_time) OVER (
        PARTITION BY topic, partition_no, record_key ORDER BY record_offset)) - epoch_us(record_time)) / 1e6
        AS behind
    FROM topic_records WHERE record_key IS NOT NULL
)
SELECT topic, partition_no, record_key, count(*) AS records, count(*) FILTER (behind > 0) AS overtaken_records,
       min(record_offset) FILTER (behind > 0) AS first_overtaken_offset, max(behind) AS max_seconds_behind
FROM compared GROUP BY topic, partition_no, record_key HAVING overtaken_records > 0
