-- Mean goals over each played match and the four before it, per team.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed) WHERE rn = 1),
sides AS (
  SELECT fixture.id AS fid, fixture.timestamp AS ts, teams.home.id AS team_id, goals.home AS gf, goals.away AS ga FROM cur
  UNION ALL
  SELECT fixture.id, fixture.timestamp, teams.away.id, goals.away, goals.home FROM cur)
SELECT team_id, fid AS fixture_id,
       count(*) OVER w::INTEGER AS games, avg(gf) OVER w AS avg_goals_for, avg(ga) OVER w AS avg_goals_against
FROM sides WHERE gf IS NOT NULL AND ga IS NOT NULL
WINDOW w AS (PARTITION BY team_id ORDER BY ts, fid ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
