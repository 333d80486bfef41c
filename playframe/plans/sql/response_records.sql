-- uses: judged_responses
SELECT endpoint, response_id, fetched_at,
       generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
FROM (SELECT *, CASE WHEN reason IS NULL THEN json_extract(body, '$[*]') END AS records FROM judged_responses)
