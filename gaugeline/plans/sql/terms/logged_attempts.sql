-- Each attempt to post a reading, once.
SELECT DISTINCT *, coalesce(status_code NOT BETWEEN 400 AND 599, false) AS ok
FROM observation_responses
