graded AS (
    SELECT
        project_id,
        name,
        income AS total_donations,
        spend AS total_expenses,
        round(0.001 * ((spend * 10000000)::HUGEINT
            // nullif(income * 100, 0)::HUGEINT), 2) AS expense_ratio_pct,
        ['HEALTHY', 'WATCH', 'AT RISK', 'CRITICAL'][
            1 + len(list_filter([6, 8, 10], lambda t: 10 * spend * sign(income) > t * abs(income)))
        ] AS risk_level
    FROM project_money
),
graded_strictly AS (
    SELECT * REPLACE (
        if(total_donations = 0 AND total_expenses > 0, 'CRITICAL', risk_level) AS risk_level
    )
    FROM graded
)
