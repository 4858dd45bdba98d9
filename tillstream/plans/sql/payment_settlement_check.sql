WITH latest_orders AS (
    SELECT order_id, country, global_id, payment_method, total_amount, true AS has_order
    FROM {order_messages}
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY broker_ts DESC, partition_no DESC, msg_offset DESC) = 1
),
payments AS (
    SELECT *, payload ->> 'OrderID' AS order_id,
        coalesce(json_type(payload, '$.Settled') = 'BOOLEAN' AND (payload ->> 'Settled') = 'true', false) AS settled,
        CASE WHEN json_type(payload, '$.Tender.Amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (payload ->> '$.Tender.Amount')::DOUBLE END AS amount
    FROM {messages}
    WHERE topic = 'payments'
),
paid AS (
    SELECT order_id, count(*) AS payments, count(*) FILTER (settled) AS settlements,
        last(amount ORDER BY broker_ts, partition_no, msg_offset) FILTER (settled) AS settled_amount
    FROM payments
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, country, global_id, payment_method, total_amount,
    coalesce(payments, 0) AS payment_count, coalesce(settlements, 0) AS settled_count, settled_amount,
    settled_amount - total_amount AS difference,
    CASE
        WHEN has_order IS NULL THEN 'no_order'
        WHEN payment_count = 0 THEN 'no_payment'
        WHEN settled_count = 0 THEN 'unsettled'
        WHEN difference IS NULL THEN 'unknown'
        WHEN abs(difference) >= 0.005 THEN 'mismatch'
        ELSE 'ok'
    END AS status
FROM latest_orders FULL JOIN paid USING (order_id)
