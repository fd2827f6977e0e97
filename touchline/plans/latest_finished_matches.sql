-- Ten latest FT matches per team, league and season by kick-off text.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND fixture.status.short = 'FT'),
sides AS (
  SELECT teams.home.id AS team_id, league.id AS league_id, league.season AS season,
         fixture.id AS fixture_id, fixture.date AS kickoff_text, request_seq, "position" FROM cur
  UNION ALL
  SELECT teams.away.id, league.id, league.season, fixture.id, fixture.date, request_seq, "position" FROM cur),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team_id, league_id, season
                               ORDER BY kickoff_text DESC, request_seq, "position") AS rank
  FROM sides)
SELECT team_id, league_id, season, fixture_id, kickoff_text, rank::INTEGER AS rank
FROM ranked WHERE rank <= 10
