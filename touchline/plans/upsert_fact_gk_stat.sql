-- Goalkeeper fact after the weekly batches; stat_id packs the match id above the player id,
-- or mixes both into a negative number where they are too long for that.
WITH f AS (SELECT *, date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS wk FROM fixture_feed),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wk, fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM f)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77)),
s AS (SELECT *, date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS wk FROM player_stat_feed),
resp AS (
  SELECT * FROM (SELECT s.*, row_number() OVER (PARTITION BY s.wk, s.fixture_id
                                              ORDER BY s.fetched_at DESC, s.request_seq DESC) AS rn
                 FROM s JOIN cur c ON c.wk = s.wk AND c.fixture.id = s.fixture_id) WHERE rn = 1),
blocks AS (SELECT wk, fixture_id, generate_subscripts(stats, 1) AS bi, unnest(stats) AS b FROM resp),
lines AS (SELECT wk, fixture_id, bi, generate_subscripts(b.players, 1) AS pi, unnest(b.players) AS p
          FROM blocks WHERE b.team.id = 77),
batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wk, fixture_id, p.player.id ORDER BY bi, pi) AS k
                 FROM lines WHERE len(p.statistics) > 0 AND upper(p.statistics[1].games.position) = 'G'
                   AND p.player.id IS NOT NULL) WHERE k = 1),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id, p.player.id ORDER BY wk DESC) AS lk
                        FROM batch) WHERE lk = 1)
SELECT CASE WHEN fixture_id BETWEEN 0 AND 2147483647 AND p.player.id BETWEEN 0 AND 4294967295
            THEN CAST(CAST(fixture_id AS HUGEINT) * 4294967296 + p.player.id AS BIGINT)
            ELSE CAST(-1 - (CAST(fixture_id AS HUGEINT) * 618033988749894847 + p.player.id) % 9223372036854775783 AS BIGINT)
       END AS stat_id, fixture_id AS match_id, p.player.id AS player_id,
       p.statistics[1].games.minutes AS minutes_played, p.statistics[1].goals.saves AS saves,
       p.statistics[1].goals.conceded AS goals_conceded,
       coalesce(p.statistics[1].goals.conceded, 0) = 0 AND coalesce(p.statistics[1].games.minutes, 0) > 0 AS clean_sheet
FROM last
