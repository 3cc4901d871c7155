SELECT *, sum(records) OVER (PARTITION BY topic ORDER BY minute_start
                             RANGE INTERVAL 14 MINUTE PRECEDING) / 900 AS trailing_per_second
FROM (SELECT topic, date_trunc('minute', timezone('UTC', record_time)) AS minute_start,
             count(*) AS records, sum(coalesce(strlen(record_value), 0))::BIGINT AS value_bytes,
             max(coalesce(strlen(record_value), 0)) AS max_value_bytes
      FROM topic_records GROUP BY topic, minute_start)
