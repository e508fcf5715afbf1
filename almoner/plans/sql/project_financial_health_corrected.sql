WITH
-- include project_money
-- include health_columns
