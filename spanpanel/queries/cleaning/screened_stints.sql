-- The stints that pass rules 1 to 8.
-- uses: screening_survivors
SELECT * EXCLUDE (rule_number) FROM screening_survivors WHERE rule_number = 8
