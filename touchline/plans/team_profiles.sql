-- Latest successful, error-free teams element per team id, with its ground.
WITH parsed AS (
  SELECT request_seq, from_json(body, '{"errors":"JSON","response":[{"team":{"id":"BIGINT","name":"VARCHAR","founded":"INTEGER","logo":"VARCHAR"},"venue":{"id":"BIGINT","name":"VARCHAR","city":"VARCHAR","capacity":"INTEGER"}}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'teams'),
ok AS (
  SELECT * FROM parsed
  WHERE NOT coalesce(CASE json_type(j.errors) WHEN 'ARRAY' THEN json_array_length(j.errors) > 0
                                              WHEN 'OBJECT' THEN len(json_keys(j.errors)) > 0 END, false)),
els AS (SELECT request_seq, generate_subscripts(j.response, 1) AS pos, unnest(j.response) AS e FROM ok),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY e.team.id ORDER BY request_seq DESC, pos) AS rn
                 FROM els WHERE e.team.id IS NOT NULL) WHERE rn = 1)
SELECT e.team.id AS team_id, e.team.name AS team_name, e.team.founded AS founded, e.team.logo AS logo,
       CASE WHEN coalesce(e.venue.id, 0) <> 0 THEN e.venue.id END AS venue_id,
       CASE WHEN coalesce(e.venue.id, 0) <> 0 THEN e.venue.name END AS venue_name,
       CASE WHEN coalesce(e.venue.id, 0) <> 0 THEN e.venue.city END AS city,
       CASE WHEN coalesce(e.venue.id, 0) <> 0 THEN e.venue.capacity END AS capacity
FROM latest
