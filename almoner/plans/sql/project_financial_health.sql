WITH
-- include project_money_once
-- include health_columns
