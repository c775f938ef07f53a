SELECT DISTINCT ON (call_id) * FROM api_calls
