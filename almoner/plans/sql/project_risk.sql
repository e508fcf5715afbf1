WITH
-- include project_money_once
,
-- include graded_projects
SELECT * FROM graded
