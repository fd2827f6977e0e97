-- Team 77's record per season of the date dimension, plus an overall row.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77)),
dated AS (SELECT *, TRY_CAST(substr(fixture.date, 1, 10) AS DATE) AS full_date FROM cur),
dates AS (
  SELECT full_date, league.season::VARCHAR AS season
  FROM (SELECT *, row_number() OVER (PARTITION BY full_date ORDER BY request_seq, "position") AS r2 FROM dated)
  WHERE r2 = 1 AND full_date IS NOT NULL),
m AS (
  SELECT d.season,
         CASE WHEN c.teams.home.id = 77 THEN c.goals.home ELSE c.goals.away END AS gf,
         CASE WHEN c.teams.home.id = 77 THEN c.goals.away ELSE c.goals.home END AS ga
  FROM dated c JOIN dates d USING (full_date)
  WHERE c.teams.home.id IS NOT NULL AND c.teams.away.id IS NOT NULL),
agg AS (
  SELECT season, count(*) FILTER (WHERE gf IS NOT NULL AND ga IS NOT NULL) AS played,
         count(*) FILTER (WHERE gf > ga) AS wins, count(*) FILTER (WHERE gf = ga) AS draws,
         count(*) FILTER (WHERE gf < ga) AS losses,
         coalesce(sum(gf) FILTER (WHERE ga IS NOT NULL), 0)::BIGINT AS goals_for,
         coalesce(sum(ga) FILTER (WHERE gf IS NOT NULL), 0)::BIGINT AS goals_against
  FROM m GROUP BY GROUPING SETS ((season), ()))
SELECT season, played, wins, draws, losses,
       CASE WHEN played = 0 THEN 0.0 ELSE wins * 100.0 / played END::DOUBLE AS win_rate, goals_for, goals_against
FROM agg
