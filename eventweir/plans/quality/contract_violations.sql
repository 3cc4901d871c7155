WITH
-- include: validation/record_faults.sql
SELECT DISTINCT topic, partition_no, record_offset, path AS field_path, rule
FROM faults JOIN records USING (record_id)
