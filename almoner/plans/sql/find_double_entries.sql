WITH twins(table_name, keys) AS (
    SELECT 'donation', list(donation_id) FROM donation
    GROUP BY donor_id, project_id, donation_date, amount, payment_method, status, donation_comment
    UNION ALL SELECT 'expenses', list(expense_id) FROM expenses
    GROUP BY project_id, staff_id, amount, expense_date, category, description
    UNION ALL SELECT 'event_tasks', list(task_id) FROM event_tasks
    GROUP BY event_id, task_name, description, priority, status
    UNION ALL SELECT 'event_volunteers', list(ev_id) FROM event_volunteers
    GROUP BY event_id, volunteer_id, participation_status, hours_volunteered
),
listed AS (
    SELECT table_name, unnest(keys) AS row_key, list_min(keys) AS first_key, len(keys) AS entries
    FROM twins
)
SELECT * FROM listed WHERE row_key > first_key
