-- uses: judged_responses
SELECT endpoint, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day, count(*) AS n_responses,
       count(reason) AS n_failed, count(*) FILTER (n = 0) AS n_empty, coalesce(sum(n), 0)::BIGINT AS n_records,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS n_late
FROM (SELECT *, CASE WHEN reason IS NULL THEN json_array_length(body) END AS n FROM judged_responses)
GROUP BY ALL
