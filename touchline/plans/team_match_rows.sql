-- Both sides of every current fixture with goals and result from that side.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1),
sides AS (
  SELECT fixture.id AS fixture_id, 'home' AS side, teams.home.id AS team_id, teams.away.id AS opponent_id,
         league.id AS league_id, league.season AS season, fixture.date AS kickoff_text,
         fixture.status.short AS status, goals.home AS goals_for, goals.away AS goals_against FROM cur
  UNION ALL
  SELECT fixture.id, 'away', teams.away.id, teams.home.id, league.id, league.season, fixture.date,
         fixture.status.short, goals.away, goals.home FROM cur)
SELECT *, CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for < goals_against THEN 'L'
               WHEN goals_for = goals_against THEN 'D' END AS result
FROM sides
