-- Matches and distinct home teams per venue id of the current fixtures.
SELECT fixture.venue.id AS venue_id, count(*) AS matches, count(DISTINCT teams.home.id) AS home_teams
FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                                   ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn
      FROM fixture_feed)
WHERE rn = 1
GROUP BY ALL
