-- Each response once, with the reason why it cannot be loaded, if any.
SELECT *,
       CASE
           WHEN status IS NULL THEN 'no_answer'
           WHEN status >= 400 THEN 'http_error'
           WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
           WHEN json_type(body) <> 'ARRAY' THEN 'not_records'
           WHEN NOT list_has_all(['OBJECT'], json_type(body, '$[*]')) THEN 'not_records'
       END AS reason
FROM (SELECT DISTINCT * FROM feed_responses)
