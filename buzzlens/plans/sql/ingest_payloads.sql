-- Accepted payloads decoded into typed message rows.
SELECT payload_id, received_at AT TIME ZONE 'UTC' AS received_at,
  CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.id') AS BIGINT) END AS message_id,
  coalesce(try_strptime(json_extract_string(value, '$.created_at'), '%Y-%m-%dT%H:%M:%S.%fZ'),
           try_strptime(json_extract_string(value, '$.created_at'), '%Y-%m-%dT%H:%M:%SZ')) AS ts,
  json_extract_string(value, '$.lang') AS lang,
  json_extract_string(value, '$.user.name') AS user_name,
  json_extract_string(value, '$.text') AS text
FROM /*PAYLOAD_REASONS*/ r WHERE reason IS NULL
