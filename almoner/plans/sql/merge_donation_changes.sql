WITH RECURSIVE
-- include requests
,
-- include merged_gifts
SELECT * FROM merged_gifts
