WITH
-- include tiered_donors
SELECT *, count(*) OVER () AS donors_processed FROM tiered
