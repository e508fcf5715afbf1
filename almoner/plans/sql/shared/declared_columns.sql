-- Each column is `name kind size`, with `!` for required text and the parent as an id's size.
declared(entity, columns) AS (
    VALUES
        ('ngo', ['ngo_id id', 'name text! 200', 'address text 300', 'phone text 30',
            'email text 100', 'mission text 1000', 'founded_date time']),
        ('staff', ['staff_id id', 'ngo_id id ngo', 'first_name text! 50', 'last_name text! 50',
            'role text 50', 'email text 100', 'phone text 30', 'hire_date time',
            'salary decimal 12']),
        ('volunteer', ['volunteer_id id', 'first_name text! 50', 'last_name text! 50',
            'phone text 30', 'email text 100', 'skills text 100', 'availability text 50',
            'registration_date time']),
        ('donor', ['donor_id id', 'name text! 100', 'donor_type text 30', 'phone text 30',
            'email text 100', 'address text 300']),
        ('projects', ['project_id id', 'ngo_id id ngo', 'staff_id id staff', 'name text! 200',
            'description text 1000', 'start_date time', 'end_date time', 'budget decimal 15']),
        ('donation', ['donation_id id', 'donor_id id donor', 'project_id id projects',
            'donation_date time', 'amount decimal 15', 'payment_method text 30', 'status text 20',
            'donation_comment text 300']),
        ('project_events', ['event_id id', 'project_id id projects', 'name text! 200',
            'event_date time', 'location text 200', 'description text 500']),
        ('event_tasks', ['task_id id', 'event_id id project_events', 'task_name text! 200',
            'description text 500', 'priority text 20', 'status text 30']),
        ('event_volunteers', ['ev_id id', 'event_id id project_events', 'volunteer_id id volunteer',
            'participation_status text 30', 'hours_volunteered decimal 6']),
        ('expenses', ['expense_id id', 'project_id id projects', 'staff_id id staff',
            'amount decimal 15', 'expense_date time', 'category text 50', 'description text 300'])
)
