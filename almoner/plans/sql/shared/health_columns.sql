SELECT
    project_id,
    name AS project_name,
    budget,
    income AS total_donated,
    spend AS total_expenses,
    income - spend AS net_balance,
    round(0.001 * ((income * 10000000)::HUGEINT
        // nullif(budget * 100, 0)::HUGEINT), 2) AS funding_pct,
    ['DEFICIT', 'BREAK-EVEN', 'PROFITABLE'][2 + sign(income - spend)] AS financial_status
FROM project_money
