-- Failed or error-reporting calls, and whether a later successful call repeated them.
WITH flagged AS (
  SELECT *, CASE WHEN status_code = 200 THEN json_extract(body, '$.errors') END AS errs FROM api_responses),
bad AS (
  SELECT * FROM flagged
  WHERE status_code <> 200
     OR coalesce(CASE json_type(errs) WHEN 'ARRAY' THEN json_array_length(errs) > 0
                                      WHEN 'OBJECT' THEN len(json_keys(errs)) > 0 END, false))
SELECT b.request_seq, b.called_at, b.endpoint, b.params, b.status_code,
       CASE WHEN b.status_code = 200 THEN b.errs::VARCHAR ELSE b.body END AS error_text,
       EXISTS (SELECT 1 FROM api_responses a WHERE a.endpoint = b.endpoint AND a.params = b.params
               AND a.status_code = 200 AND a.request_seq > b.request_seq) AS retried
FROM bad b
