WITH RECURSIVE
-- include: operators/distinct_events.sql
, chains (payment_id, chain_status, root_payment_id, depth) AS (
    SELECT payment_id, if(parent_payment_id <> '', 'broken', 'complete'), payment_id, 0
    FROM current_payments AS p
    ANTI JOIN current_payments AS parent ON parent.payment_id = nullif(p.parent_payment_id, '')
    UNION ALL
    SELECT child.payment_id, chain_status, root_payment_id, depth + 1
    FROM chains JOIN current_payments AS child ON nullif(parent_payment_id, '') = chains.payment_id
), sizes AS (
    SELECT root_payment_id, count(*) AS chain_size,
           count(*) FILTER (payment_status = 'failed') AS chain_failures
    FROM chains JOIN current_payments USING (payment_id) GROUP BY root_payment_id
)
SELECT payment_id, coalesce(chain_status, 'cycle') AS chain_status, root_payment_id, depth,
       chain_size, chain_failures
FROM current_payments LEFT JOIN chains USING (payment_id) LEFT JOIN sizes USING (root_payment_id)
