-- The ordered and clipped stints that pass rules 11 to 13.
-- uses: sequencing_survivors
SELECT * EXCLUDE (rule_number) FROM sequencing_survivors WHERE rule_number = 13
