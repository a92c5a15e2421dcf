SELECT payload_id, received_at, value,
  CASE
    WHEN NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT' THEN 'invalid_json'
    WHEN (json_exists(value, '$.limit') OR json_exists(value, '$.delete')) AND NOT json_exists(value, '$.text') THEN 'notice'
    WHEN coalesce(json_type(value, '$.text'), '') <> 'VARCHAR' THEN 'missing_text'
    WHEN coalesce(json_type(value, '$.user'), '') <> 'OBJECT' THEN 'missing_user'
    WHEN coalesce(json_type(value, '$.user.name'), '') <> 'VARCHAR' THEN 'missing_user_name'
  END AS reason
FROM payloads
