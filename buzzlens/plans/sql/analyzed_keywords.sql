-- Distinct keywords (exact text) of valid tallies.
SELECT DISTINCT keyword FROM /*VALID_TALLIES*/ v
