WITH months AS (
    SELECT
        date_trunc('month', donation_date) AS first_day,
        sum(amount) AS total,
        count(*) AS gifts,
        row_number() OVER (ORDER BY first_day NULLS LAST) AS n
    FROM donation GROUP BY first_day
),
neighbours AS (
    SELECT
        *,
        (SELECT total FROM months WHERE n = m.n - 1) AS previous,
        (SELECT sum(total) FROM months WHERE n BETWEEN m.n - 2 AND m.n) AS recent,
        (SELECT count(total) FROM months WHERE n BETWEEN m.n - 2 AND m.n) AS recent_rows,
        (
            SELECT sum(total) FROM months
            WHERE n <= m.n AND year(first_day) IS NOT DISTINCT FROM year(m.first_day)
        ) AS year_to_date
    FROM months m
)
SELECT
    strftime(first_day, '%Y') AS yr,
    strftime(first_day, '%m') AS mo,
    total AS monthly_total,
    gifts AS donation_count,
    year_to_date AS cumulative_yearly,
    round(0.001 * ((recent * 100000)::HUGEINT
        // nullif(recent_rows * 100, 0)::HUGEINT), 2) AS moving_avg_3mo,
    round(0.001 * (((total - previous) * 10000000)::HUGEINT
        // nullif(previous * 100, 0)::HUGEINT), 2) AS growth_rate_pct
FROM neighbours
