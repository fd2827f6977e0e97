-- Key, not-null, length and foreign-key violations in team 77's seven star tables.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77)),
teams_parsed AS (
  SELECT request_seq, from_json(body, '{"errors":"JSON","response":[{"team":{"id":"BIGINT","name":"VARCHAR"},"venue":{"id":"BIGINT","name":"VARCHAR","city":"VARCHAR"}}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'teams'),
team_els AS (SELECT request_seq, generate_subscripts(j.response, 1) AS pos, unnest(j.response) AS e FROM teams_parsed),
profile AS (SELECT * FROM team_els WHERE e.team.id = 77 ORDER BY request_seq DESC, pos LIMIT 1),
dim_team AS (
  SELECT team_id, team_name, 'Premier League' AS league FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY pri, seq, pos, side) AS k FROM (
      SELECT e.team.id AS team_id, e.team.name AS team_name, 0 AS pri, 0 AS seq, 0 AS pos, 0 AS side FROM profile
      UNION ALL SELECT teams.home.id, teams.home.name, 1, request_seq, "position", 0 FROM cur WHERE teams.home.id IS NOT NULL
      UNION ALL SELECT teams.away.id, teams.away.name, 1, request_seq, "position", 1 FROM cur WHERE teams.away.id IS NOT NULL))
  WHERE k = 1),
dim_venue AS (
  SELECT venue_id, venue_name, city FROM (
    SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY pri, seq, pos) AS k FROM (
      SELECT e.venue.id AS venue_id, e.venue.name AS venue_name, e.venue.city AS city, 0 AS pri, 0 AS seq, 0 AS pos
      FROM profile WHERE coalesce(e.venue.id, 0) <> 0
      UNION ALL SELECT fixture.venue.id, fixture.venue.name, fixture.venue.city, 1, request_seq, "position"
      FROM cur WHERE coalesce(fixture.venue.id, 0) <> 0))
  WHERE k = 1),
dated AS (SELECT *, TRY_CAST(substr(fixture.date, 1, 10) AS DATE) AS full_date FROM cur),
dim_date AS (
  SELECT full_date, (year(full_date) * 10000 + month(full_date) * 100 + day(full_date))::INTEGER AS date_id,
         league.season::VARCHAR AS season, dayname(full_date) AS day_of_week
  FROM (SELECT *, row_number() OVER (PARTITION BY full_date ORDER BY request_seq, "position") AS k FROM dated) WHERE k = 1),
fact_match AS (
  SELECT fixture.id AS match_id, (year(full_date) * 10000 + month(full_date) * 100 + day(full_date))::INTEGER AS date_id,
         fixture.venue.id AS venue_id, teams.home.id AS home_team_id, teams.away.id AS away_team_id,
         league.name AS competition FROM dated),
resp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, request_seq DESC) AS rn
                 FROM player_stat_feed WHERE fixture_id IN (SELECT fixture.id FROM cur)) WHERE rn = 1),
blocks AS (SELECT fixture_id, request_seq, generate_subscripts(stats, 1) AS bi, unnest(stats) AS b FROM resp),
lines AS (SELECT fixture_id, request_seq, bi, b.team.id AS team_id, generate_subscripts(b.players, 1) AS pi,
                 unnest(b.players) AS p FROM blocks WHERE b.team.id = 77),
stat_lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id, p.player.id,
                   upper(coalesce(p.statistics[1].games.position, '')) = 'G' ORDER BY bi, pi) AS k
                 FROM lines WHERE len(p.statistics) > 0 AND p.player.id IS NOT NULL) WHERE k = 1),
fact_player_stat AS (
  SELECT fixture_id AS match_id, p.player.id AS player_id, team_id FROM stat_lines
  WHERE upper(coalesce(p.statistics[1].games.position, '')) <> 'G'),
fact_gk_stat AS (
  SELECT fixture_id AS match_id, p.player.id AS player_id FROM stat_lines
  WHERE upper(coalesce(p.statistics[1].games.position, '')) = 'G'),
squad_parsed AS (
  SELECT request_seq, from_json(body, '{"errors":"JSON","response":[{"team":{"id":"BIGINT"},"players":[{"id":"BIGINT","name":"VARCHAR","position":"VARCHAR"}]}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'players/squads'),
squad_els AS (SELECT request_seq, generate_subscripts(j.response, 1) AS pos, unnest(j.response) AS e FROM squad_parsed),
squad_el AS (SELECT * FROM squad_els WHERE e.team.id = 77 ORDER BY request_seq DESC, pos LIMIT 1),
squad_p AS (SELECT e.team.id AS team_id, generate_subscripts(e.players, 1) AS lp, unnest(e.players) AS p FROM squad_el),
squad AS (
  SELECT p.id AS player_id, team_id, p.name AS full_name, p.position AS position
  FROM (SELECT *, row_number() OVER (PARTITION BY p.id ORDER BY lp) AS r FROM squad_p WHERE p.id IS NOT NULL) WHERE r = 1),
extra AS (
  SELECT p.player.id AS player_id, team_id, p.player.name AS full_name, p.statistics[1].games.position AS position
  FROM (SELECT *, row_number() OVER (PARTITION BY p.player.id ORDER BY request_seq, bi, pi) AS r FROM lines
        WHERE p.player.id IS NOT NULL AND p.player.id NOT IN (SELECT player_id FROM squad)) WHERE r = 1),
dim_player AS (SELECT * FROM squad UNION ALL SELECT * FROM extra),
checks AS (
  SELECT 'dim_team' AS table_name, 'primary_key' AS check_name, 'team_id' AS column_name, team_id::VARCHAR AS bad_value, count(*) AS rows FROM dim_team GROUP BY team_id HAVING count(*) > 1
  UNION ALL SELECT 'dim_venue', 'primary_key', 'venue_id', venue_id::VARCHAR, count(*) FROM dim_venue GROUP BY venue_id HAVING count(*) > 1
  UNION ALL SELECT 'dim_player', 'primary_key', 'player_id', player_id::VARCHAR, count(*) FROM dim_player GROUP BY player_id HAVING count(*) > 1
  UNION ALL SELECT 'dim_date', 'primary_key', 'full_date', full_date::VARCHAR, count(*) FROM dim_date GROUP BY full_date HAVING count(*) > 1
  UNION ALL SELECT 'fact_match', 'primary_key', 'match_id', match_id::VARCHAR, count(*) FROM fact_match GROUP BY match_id HAVING count(*) > 1
  UNION ALL SELECT 'dim_team', 'not_null', 'team_name', NULL, count(*) FROM dim_team WHERE team_name IS NULL HAVING count(*) > 0
  UNION ALL SELECT 'dim_player', 'not_null', 'full_name', NULL, count(*) FROM dim_player WHERE full_name IS NULL HAVING count(*) > 0
  UNION ALL SELECT 'dim_date', 'not_null', 'full_date', NULL, count(*) FROM dim_date WHERE full_date IS NULL HAVING count(*) > 0
  UNION ALL SELECT 'dim_team', 'length', 'team_name', team_name, count(*) FROM dim_team WHERE length(team_name) > 100 GROUP BY ALL
  UNION ALL SELECT 'dim_team', 'length', 'league', league, count(*) FROM dim_team WHERE length(league) > 100 GROUP BY ALL
  UNION ALL SELECT 'dim_venue', 'length', 'venue_name', venue_name, count(*) FROM dim_venue WHERE length(venue_name) > 150 GROUP BY ALL
  UNION ALL SELECT 'dim_venue', 'length', 'city', city, count(*) FROM dim_venue WHERE length(city) > 100 GROUP BY ALL
  UNION ALL SELECT 'dim_player', 'length', 'full_name', full_name, count(*) FROM dim_player WHERE length(full_name) > 150 GROUP BY ALL
  UNION ALL SELECT 'dim_player', 'length', 'position', position, count(*) FROM dim_player WHERE length(position) > 50 GROUP BY ALL
  UNION ALL SELECT 'dim_date', 'length', 'season', season, count(*) FROM dim_date WHERE length(season) > 20 GROUP BY ALL
  UNION ALL SELECT 'dim_date', 'length', 'day_of_week', day_of_week, count(*) FROM dim_date WHERE length(day_of_week) > 15 GROUP BY ALL
  UNION ALL SELECT 'fact_match', 'length', 'competition', competition, count(*) FROM fact_match WHERE length(competition) > 100 GROUP BY ALL
  UNION ALL SELECT 'fact_match', 'foreign_key', 'date_id', date_id::VARCHAR, count(*) FROM fact_match WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL) GROUP BY ALL
  UNION ALL SELECT 'fact_match', 'foreign_key', 'venue_id', venue_id::VARCHAR, count(*) FROM fact_match WHERE venue_id IS NOT NULL AND venue_id NOT IN (SELECT venue_id FROM dim_venue) GROUP BY ALL
  UNION ALL SELECT 'fact_match', 'foreign_key', 'home_team_id', home_team_id::VARCHAR, count(*) FROM fact_match WHERE home_team_id IS NOT NULL AND home_team_id NOT IN (SELECT team_id FROM dim_team) GROUP BY ALL
  UNION ALL SELECT 'fact_match', 'foreign_key', 'away_team_id', away_team_id::VARCHAR, count(*) FROM fact_match WHERE away_team_id IS NOT NULL AND away_team_id NOT IN (SELECT team_id FROM dim_team) GROUP BY ALL
  UNION ALL SELECT 'fact_player_stat', 'foreign_key', 'match_id', match_id::VARCHAR, count(*) FROM fact_player_stat WHERE match_id NOT IN (SELECT match_id FROM fact_match) GROUP BY ALL
  UNION ALL SELECT 'fact_player_stat', 'foreign_key', 'player_id', player_id::VARCHAR, count(*) FROM fact_player_stat WHERE player_id NOT IN (SELECT player_id FROM dim_player) GROUP BY ALL
  UNION ALL SELECT 'fact_player_stat', 'foreign_key', 'team_id', team_id::VARCHAR, count(*) FROM fact_player_stat WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM dim_team) GROUP BY ALL
  UNION ALL SELECT 'fact_gk_stat', 'foreign_key', 'match_id', match_id::VARCHAR, count(*) FROM fact_gk_stat WHERE match_id NOT IN (SELECT match_id FROM fact_match) GROUP BY ALL
  UNION ALL SELECT 'fact_gk_stat', 'foreign_key', 'player_id', player_id::VARCHAR, count(*) FROM fact_gk_stat WHERE player_id NOT IN (SELECT player_id FROM dim_player) GROUP BY ALL
  UNION ALL SELECT 'dim_player', 'foreign_key', 'team_id', team_id::VARCHAR, count(*) FROM dim_player WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM dim_team) GROUP BY ALL)
SELECT table_name, check_name, column_name, bad_value, rows FROM checks
