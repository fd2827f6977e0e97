-- Team 77's home ground from its latest profile, then venues of its current fixtures.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77)),
parsed AS (
  SELECT request_seq, from_json(body, '{"errors":"JSON","response":[{"team":{"id":"BIGINT"},"venue":{"id":"BIGINT","name":"VARCHAR","city":"VARCHAR","capacity":"INTEGER"}}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'teams'),
els AS (SELECT request_seq, generate_subscripts(j.response, 1) AS pos, unnest(j.response) AS e FROM parsed),
latest AS (SELECT * FROM els WHERE e.team.id = 77 ORDER BY request_seq DESC, pos LIMIT 1),
profile AS (
  SELECT e.venue.id AS venue_id, e.venue.name AS venue_name, e.venue.city AS city, e.venue.capacity AS capacity,
         0 AS pri, 0 AS seq, 0 AS pos FROM latest WHERE coalesce(e.venue.id, 0) <> 0),
fx AS (
  SELECT fixture.venue.id AS venue_id, fixture.venue.name AS venue_name, fixture.venue.city AS city,
         NULL::INTEGER AS capacity, 1 AS pri, request_seq AS seq, "position" AS pos
  FROM cur WHERE coalesce(fixture.venue.id, 0) <> 0),
allrows AS (SELECT * FROM profile UNION ALL SELECT * FROM fx)
SELECT venue_id, venue_name, city, capacity
FROM (SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY pri, seq, pos) AS rn FROM allrows)
WHERE rn = 1
