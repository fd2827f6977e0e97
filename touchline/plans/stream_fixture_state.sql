-- The state a stream of fixture snapshots ends in: newest snapshot and distinct snapshot count.
WITH u AS (SELECT DISTINCT ON (fixture.id, request_seq, "position") * FROM fixture_feed)
SELECT fixture.id AS fixture_id,
       arg_max(fixture.status.short, (fetched_at, request_seq, -"position")) AS status,
       arg_max(goals.home, (fetched_at, request_seq, -"position")) AS home_goals,
       arg_max(goals.away, (fetched_at, request_seq, -"position")) AS away_goals,
       max(fetched_at) AS fetched_at, count(*) AS snapshots
FROM u GROUP BY ALL
