donor_totals AS (
    SELECT donor_id, name, donor_type, count(*) AS gifts, sum(amount) AS total
    FROM donation JOIN donor USING (donor_id)
    GROUP BY ALL
)
