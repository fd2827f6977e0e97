-- Team dimension after the weekly batches: each team from the last week that built it.
WITH f AS (SELECT *, date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS wk FROM fixture_feed),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wk, fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM f)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77)),
parsed AS (
  SELECT date_trunc('week', called_at AT TIME ZONE 'UTC') AS wk, request_seq,
         from_json(body, '{"errors":"JSON","response":[{"team":{"id":"BIGINT","name":"VARCHAR","founded":"INTEGER","logo":"VARCHAR"}}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'teams'),
els AS (SELECT wk, request_seq, generate_subscripts(j.response, 1) AS pos, unnest(j.response) AS e FROM parsed),
profile AS (
  SELECT wk, e.team.id AS team_id, e.team.name AS team_name, e.team.founded AS founded_year, e.team.logo AS logo_url,
         0 AS pri, 0 AS seq, 0 AS pos, 0 AS side
  FROM (SELECT *, row_number() OVER (PARTITION BY wk ORDER BY request_seq DESC, pos) AS k FROM els WHERE e.team.id = 77)
  WHERE k = 1),
sides AS (
  SELECT wk, teams.home.id AS team_id, teams.home.name AS team_name, NULL::INTEGER AS founded_year,
         teams.home.logo AS logo_url, 1 AS pri, request_seq AS seq, "position" AS pos, 0 AS side FROM cur
  UNION ALL
  SELECT wk, teams.away.id, teams.away.name, NULL::INTEGER, teams.away.logo, 1, request_seq, "position", 1 FROM cur),
batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wk, team_id ORDER BY pri, seq, pos, side) AS k
                 FROM (SELECT * FROM profile UNION ALL SELECT * FROM sides WHERE team_id IS NOT NULL)) WHERE k = 1)
SELECT team_id, team_name, 'Premier League' AS league, founded_year, logo_url
FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY wk DESC) AS last_k FROM batch) WHERE last_k = 1
