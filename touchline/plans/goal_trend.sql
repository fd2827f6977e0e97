-- Goals for and against team 77 per played match.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77)),
parsed AS (
  SELECT request_seq, from_json(body, '{"errors":"JSON","response":[{"team":{"id":"BIGINT","name":"VARCHAR"}}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'teams'),
els AS (SELECT request_seq, generate_subscripts(j.response, 1) AS pos, unnest(j.response) AS e FROM parsed),
profile AS (
  SELECT e.team.id AS team_id, e.team.name AS team_name, 0 AS pri, 0 AS seq, 0 AS pos, 0 AS side
  FROM els WHERE e.team.id = 77 ORDER BY request_seq DESC, pos LIMIT 1),
sides AS (
  SELECT teams.home.id AS team_id, teams.home.name AS team_name, 1 AS pri, request_seq AS seq, "position" AS pos, 0 AS side FROM cur
  UNION ALL
  SELECT teams.away.id, teams.away.name, 1, request_seq, "position", 1 FROM cur),
dim_team AS (
  SELECT team_id, team_name FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY pri, seq, pos, side) AS k
    FROM (SELECT * FROM profile UNION ALL SELECT * FROM sides WHERE team_id IS NOT NULL)) WHERE k = 1),
dated AS (SELECT *, TRY_CAST(substr(fixture.date, 1, 10) AS DATE) AS full_date FROM cur),
dim_date AS (
  SELECT full_date, league.season::VARCHAR AS season
  FROM (SELECT *, row_number() OVER (PARTITION BY full_date ORDER BY request_seq, "position") AS k FROM dated)
  WHERE k = 1 AND full_date IS NOT NULL),
ml AS (
  SELECT c.fixture.id AS match_id, c.full_date, d.season, c.league.name AS competition,
         h.team_name AS home_team, a.team_name AS away_team, c.goals.home AS home_goals, c.goals.away AS away_goals,
         CASE WHEN c.teams.home.id = 77 THEN c.goals.home ELSE c.goals.away END AS goals_for,
         CASE WHEN c.teams.home.id = 77 THEN c.goals.away ELSE c.goals.home END AS goals_against
  FROM dated c JOIN dim_date d USING (full_date)
  JOIN dim_team h ON h.team_id = c.teams.home.id JOIN dim_team a ON a.team_id = c.teams.away.id),
matches AS (
  SELECT *, CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for < goals_against THEN 'L'
                 WHEN goals_for = goals_against THEN 'D' END AS result FROM ml)
SELECT match_id, full_date, goals_for, goals_against FROM matches WHERE result IS NOT NULL
