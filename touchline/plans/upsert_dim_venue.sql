-- Venue dimension after the weekly batches: each venue from the last week that built it.
WITH f AS (SELECT *, date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS wk FROM fixture_feed),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wk, fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM f)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77)),
parsed AS (
  SELECT date_trunc('week', called_at AT TIME ZONE 'UTC') AS wk, request_seq,
         from_json(body, '{"errors":"JSON","response":[{"team":{"id":"BIGINT"},"venue":{"id":"BIGINT","name":"VARCHAR","city":"VARCHAR","capacity":"INTEGER"}}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'teams'),
els AS (SELECT wk, request_seq, generate_subscripts(j.response, 1) AS pos, unnest(j.response) AS e FROM parsed),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wk ORDER BY request_seq DESC, pos) AS k
                          FROM els WHERE e.team.id = 77) WHERE k = 1),
profile AS (
  SELECT wk, e.venue.id AS venue_id, e.venue.name AS venue_name, e.venue.city AS city, e.venue.capacity AS capacity,
         0 AS pri, 0 AS seq, 0 AS pos FROM latest WHERE coalesce(e.venue.id, 0) <> 0),
fx AS (
  SELECT wk, fixture.venue.id AS venue_id, fixture.venue.name AS venue_name, fixture.venue.city AS city,
         NULL::INTEGER AS capacity, 1 AS pri, request_seq AS seq, "position" AS pos
  FROM cur WHERE coalesce(fixture.venue.id, 0) <> 0),
batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wk, venue_id ORDER BY pri, seq, pos) AS k
                 FROM (SELECT * FROM profile UNION ALL SELECT * FROM fx)) WHERE k = 1)
SELECT venue_id, venue_name, city, capacity
FROM (SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY wk DESC) AS lk FROM batch) WHERE lk = 1
