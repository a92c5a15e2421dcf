-- Rejected payloads counted by first rejection reason.
SELECT reason, count(*) AS cnt FROM /*PAYLOAD_REASONS*/ r WHERE reason IS NOT NULL GROUP BY reason
