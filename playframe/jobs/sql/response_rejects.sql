-- uses: judged_responses
SELECT response_id, endpoint, status, fetched_at, reason, length(body)::INT AS body_chars,
       coalesce(fetched_at < max(fetched_at) FILTER (reason IS NULL) OVER request, false) AS recovered
FROM judged_responses
WINDOW request AS (PARTITION BY endpoint, req_gid, req_year, req_week)
QUALIFY reason IS NOT NULL
