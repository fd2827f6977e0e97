-- Distinct snapshots per fixture, first and last fetch and status, and changed final scores.
WITH u AS (SELECT DISTINCT ON (fixture.id, request_seq, "position") * FROM fixture_feed)
SELECT fixture.id AS fixture_id, count(*) AS snapshots, min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched,
       arg_min(fixture.status.short, (fetched_at, request_seq, "position")) AS first_status,
       arg_max(fixture.status.short, (fetched_at, request_seq, "position")) AS last_status,
       count(DISTINCT (goals.home, goals.away)) FILTER (
         WHERE fixture.status.short IN ('FT', 'AET', 'PEN', 'AWD') AND goals.home IS NOT NULL
           AND goals.away IS NOT NULL) > 1 AS score_changed
FROM u GROUP BY ALL
