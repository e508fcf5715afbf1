WITH gifts AS (
    SELECT *, count(*) OVER (PARTITION BY donor_type) AS of_type
    FROM donation JOIN donor USING (donor_id)
)
SELECT
    donor_type,
    payment_method,
    count(*) AS transaction_count,
    sum(amount) AS total_amount,
    round(0.001 * ((count(*) * 10000000)::HUGEINT
        // nullif(of_type * 100, 0)::HUGEINT), 2) AS pct_within_type
FROM gifts GROUP BY donor_type, payment_method, of_type
