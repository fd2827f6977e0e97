-- Current snapshot per fixture: greatest fetched_at, then request_seq, then lowest position.
SELECT fixture.id AS fixture_id, request_seq, "position", fixture.date AS kickoff_text,
       fixture.status.short AS status, league.id AS league_id, league.name AS league_name,
       league.season AS season, league.round AS round, teams.home.id AS home_team_id,
       teams.home.name AS home_team_name, teams.away.id AS away_team_id,
       teams.away.name AS away_team_name, goals.home AS home_goals, goals.away AS away_goals,
       fixture.venue.id AS venue_id, fixture.referee AS referee
FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                                   ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn
      FROM fixture_feed)
WHERE rn = 1
