-- Rows of each star table built for team 77, which a refresh into empty tables writes.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77)),
resp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, request_seq DESC) AS rn
                 FROM player_stat_feed WHERE fixture_id IN (SELECT fixture.id FROM cur)) WHERE rn = 1),
blocks AS (SELECT fixture_id, request_seq, generate_subscripts(stats, 1) AS bi, unnest(stats) AS b FROM resp),
lines AS (SELECT fixture_id, request_seq, bi, generate_subscripts(b.players, 1) AS pi, unnest(b.players) AS p
          FROM blocks WHERE b.team.id = 77),
stat_lines AS (SELECT * FROM lines WHERE len(p.statistics) > 0 AND p.player.id IS NOT NULL),
teams_parsed AS (
  SELECT request_seq, from_json(body, '{"errors":"JSON","response":[{"team":{"id":"BIGINT"},"venue":{"id":"BIGINT"}}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'teams'),
team_els AS (SELECT request_seq, generate_subscripts(j.response, 1) AS pos, unnest(j.response) AS e FROM teams_parsed),
profile AS (SELECT * FROM team_els WHERE e.team.id = 77 ORDER BY request_seq DESC, pos LIMIT 1),
squad_parsed AS (
  SELECT request_seq, from_json(body, '{"errors":"JSON","response":[{"team":{"id":"BIGINT"},"players":[{"id":"BIGINT"}]}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'players/squads'),
squad_els AS (SELECT request_seq, generate_subscripts(j.response, 1) AS pos, unnest(j.response) AS e FROM squad_parsed),
squad_el AS (SELECT * FROM squad_els WHERE e.team.id = 77 ORDER BY request_seq DESC, pos LIMIT 1),
squad AS (SELECT DISTINCT unnest(e.players).id AS player_id FROM squad_el),
teams AS (SELECT teams.home.id AS t FROM cur UNION SELECT teams.away.id FROM cur UNION SELECT 77 FROM profile),
venues AS (
  SELECT fixture.venue.id AS v FROM cur WHERE coalesce(fixture.venue.id, 0) <> 0
  UNION SELECT e.venue.id FROM profile WHERE coalesce(e.venue.id, 0) <> 0),
players AS (
  SELECT player_id FROM squad WHERE player_id IS NOT NULL
  UNION SELECT p.player.id FROM lines WHERE p.player.id IS NOT NULL)
SELECT 'dim_team' AS table_name, (SELECT count(*) FROM teams WHERE t IS NOT NULL) AS rows
UNION ALL SELECT 'dim_venue', (SELECT count(*) FROM venues)
UNION ALL SELECT 'dim_player', (SELECT count(*) FROM players)
UNION ALL SELECT 'dim_date', (SELECT count(DISTINCT TRY_CAST(substr(fixture.date, 1, 10) AS DATE)) FROM cur)
UNION ALL SELECT 'fact_match', (SELECT count(*) FROM cur)
UNION ALL SELECT 'fact_player_stat', (SELECT count(DISTINCT (fixture_id, p.player.id)) FROM stat_lines
                                      WHERE upper(coalesce(p.statistics[1].games.position, '')) <> 'G')
UNION ALL SELECT 'fact_gk_stat', (SELECT count(DISTINCT (fixture_id, p.player.id)) FROM stat_lines
                                  WHERE upper(p.statistics[1].games.position) = 'G')
