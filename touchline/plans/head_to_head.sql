-- All-time record per unordered pair of teams, lower id first.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND goals.home IS NOT NULL AND goals.away IS NOT NULL),
p AS (
  SELECT least(teams.home.id, teams.away.id) AS team_a, greatest(teams.home.id, teams.away.id) AS team_b,
         CASE WHEN teams.home.id <= teams.away.id THEN goals.home ELSE goals.away END AS ga,
         CASE WHEN teams.home.id <= teams.away.id THEN goals.away ELSE goals.home END AS gb
  FROM cur)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ga > gb) AS a_wins,
       count(*) FILTER (WHERE ga < gb) AS b_wins, count(*) FILTER (WHERE ga = gb) AS draws,
       sum(ga)::BIGINT AS a_goals, sum(gb)::BIGINT AS b_goals
FROM p GROUP BY ALL
