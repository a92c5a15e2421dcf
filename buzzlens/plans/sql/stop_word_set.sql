-- Distinct words of the en stop list when its body is a JSON array of strings.
SELECT word FROM /*EN_STOPS*/ s WHERE word IS NOT NULL
