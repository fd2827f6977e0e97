-- Calls, rate-limited calls, error-reporting calls and lowest quota per UTC day.
SELECT CAST(called_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE status_code = 429) AS rate_limited,
       count(*) FILTER (WHERE status_code = 200 AND coalesce(
           CASE json_type(json_extract(body, '$.errors'))
                WHEN 'ARRAY' THEN json_array_length(json_extract(body, '$.errors')) > 0
                WHEN 'OBJECT' THEN len(json_keys(json_extract(body, '$.errors'))) > 0 END, false)) AS errors,
       min(quota_left) AS min_quota
FROM api_responses
GROUP BY ALL
