WITH
-- include project_money
,
-- include graded_projects
SELECT * FROM graded_strictly
