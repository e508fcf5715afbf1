SELECT
    strftime(donation_date, '%Y') AS year,
    sum(if(quarter(donation_date) = 1, amount, 0)) AS q1,
    sum(if(quarter(donation_date) = 2, amount, 0)) AS q2,
    sum(if(quarter(donation_date) = 3, amount, 0)) AS q3,
    sum(if(quarter(donation_date) = 4, amount, 0)) AS q4,
    sum(amount) AS annual_total
FROM donation GROUP BY 1
