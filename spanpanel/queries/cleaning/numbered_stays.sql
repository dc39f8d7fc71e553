-- The numbered stints that pass rules 9 and 10.
-- uses: numbering_survivors
SELECT * EXCLUDE (rule_number) FROM numbering_survivors WHERE rule_number = 10
