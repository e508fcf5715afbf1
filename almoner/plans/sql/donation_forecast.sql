WITH gifts AS (
    SELECT ngo_id, 12 * (year(donation_date) - 2019) + month(donation_date) AS t, amount
    FROM donation JOIN projects USING (project_id)
    WHERE amount IS NOT NULL AND t BETWEEN 1 AND 72
),
series AS (
    SELECT ngo_id, t, (t - 1) % 12 + 1 AS season, coalesce(sum(amount), 0)::DOUBLE AS y
    FROM (SELECT DISTINCT ngo_id, unnest(range(1, 73)) AS t FROM gifts)
    LEFT JOIN gifts USING (ngo_id, t)
    GROUP BY ngo_id, t
),
seasons AS (SELECT ngo_id, season, avg(t) AS mean_t, avg(y) AS mean_y FROM series GROUP BY ALL),
slopes AS (
    SELECT ngo_id, regr_slope(y - mean_y, t - mean_t) AS monthly_slope
    FROM series JOIN seasons USING (ngo_id, season) GROUP BY ngo_id
)
SELECT
    ngo_id,
    printf('2025-%02d', season) AS month,
    mean_y + monthly_slope * (72 + season - mean_t) AS forecast_amount,
    monthly_slope
FROM seasons JOIN slopes USING (ngo_id)
