-- Current fixtures of team 77 with the result from its side.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77))
SELECT fixture.id AS match_id, TRY_CAST(substr(fixture.date, 1, 10) AS DATE) AS full_date,
       fixture.venue.id AS venue_id, teams.home.id AS home_team_id, teams.away.id AS away_team_id,
       league.name AS competition, goals.home AS home_goals, goals.away AS away_goals,
       CASE WHEN (CASE WHEN teams.home.id = 77 THEN goals.home ELSE goals.away END)
               > (CASE WHEN teams.home.id = 77 THEN goals.away ELSE goals.home END) THEN 'W'
            WHEN (CASE WHEN teams.home.id = 77 THEN goals.home ELSE goals.away END)
               < (CASE WHEN teams.home.id = 77 THEN goals.away ELSE goals.home END) THEN 'L'
            WHEN goals.home = goals.away THEN 'D' END AS result,
       NULL::DECIMAL(5,2) AS possession_pct, fixture.status.short AS status
FROM cur
