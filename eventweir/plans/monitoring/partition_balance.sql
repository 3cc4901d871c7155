WITH counted AS (
    SELECT *, count(record_key) OVER (PARTITION BY topic, partition_no, record_key) AS key_records,
           count(record_key) OVER (PARTITION BY topic, record_key) AS topic_key_records
    FROM topic_records
)
SELECT topic, partition_no, count(*) AS records,
       count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio,
       count(*) - count(record_key) AS null_keys, count(DISTINCT record_key) AS distinct_keys,
       count(DISTINCT record_key) FILTER (topic_key_records > key_records) AS split_keys,
       first(record_key ORDER BY key_records DESC, record_key) AS top_key,
       max(key_records) AS top_key_records
FROM counted GROUP BY topic, partition_no
