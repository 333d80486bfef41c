WITH attempts AS (
    SELECT *, status IS NULL OR status >= 400 AS failed,
           fetched_at > lag(fetched_at) OVER request + INTERVAL 600 SECOND AS starts
    FROM (SELECT DISTINCT * FROM feed_responses)
    WINDOW request AS (PARTITION BY endpoint, req_gid, req_year, req_week ORDER BY fetched_at, response_id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER request AS burst
    FROM attempts
    WINDOW request AS (PARTITION BY endpoint, req_gid, req_year, req_week ORDER BY fetched_at, response_id)
)
SELECT endpoint, req_gid, req_year, req_week, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS n_attempts, count(*) FILTER (failed) AS n_errors,
       NOT last(failed ORDER BY fetched_at, response_id) AS answered
FROM numbered
GROUP BY endpoint, req_gid, req_year, req_week, burst
