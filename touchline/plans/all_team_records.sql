-- Record of every team per competition and season from current fixtures.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1),
sides AS (
  SELECT teams.home.id AS team_id, league.id AS league_id, league.season AS season,
         goals.home AS gf, goals.away AS ga FROM cur
  UNION ALL
  SELECT teams.away.id, league.id, league.season, goals.away, goals.home FROM cur)
SELECT team_id, league_id, season,
       count(*) FILTER (WHERE gf IS NOT NULL AND ga IS NOT NULL) AS played,
       count(*) FILTER (WHERE gf > ga) AS wins,
       count(*) FILTER (WHERE gf = ga) AS draws,
       count(*) FILTER (WHERE gf < ga) AS losses,
       coalesce(sum(gf) FILTER (WHERE gf IS NOT NULL AND ga IS NOT NULL), 0)::BIGINT AS goals_for,
       coalesce(sum(ga) FILTER (WHERE gf IS NOT NULL AND ga IS NOT NULL), 0)::BIGINT AS goals_against,
       CASE WHEN count(*) FILTER (WHERE gf IS NOT NULL AND ga IS NOT NULL) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE gf > ga) * 100.0
                 / count(*) FILTER (WHERE gf IS NOT NULL AND ga IS NOT NULL) END::DOUBLE AS win_rate
FROM sides
GROUP BY ALL
