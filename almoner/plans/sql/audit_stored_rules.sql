WITH
-- include project_money
SELECT 'PROJECT_OVER_CAP' AS rule, project_id AS row_key, spend AS measure
FROM project_money WHERE 2 * spend > 3 * budget
UNION ALL SELECT 'GIFT_NOT_POSITIVE', donation_id, amount FROM donation WHERE amount <= 0
UNION ALL SELECT 'GIFT_NO_STATUS', donation_id, NULL FROM donation WHERE status IS NULL
UNION ALL SELECT 'GIFT_NO_DATE', donation_id, NULL FROM donation WHERE donation_date IS NULL
UNION ALL SELECT 'VOLUNTEER_NO_DATE', volunteer_id, NULL FROM volunteer
    WHERE registration_date IS NULL
UNION ALL SELECT 'PAIR_REPEATED', ev_id, NULL FROM event_volunteers
    WHERE ev_id NOT IN (SELECT min(ev_id) FROM event_volunteers GROUP BY event_id, volunteer_id)
