-- Strictly decoded snapshot words; a repeated key keeps its last value.
SELECT post_id, keyword, word, cnt FROM /*DECODED_CLOUDS*/ d
