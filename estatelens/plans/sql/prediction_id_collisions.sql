SELECT prediction_id, min(user_email) AS user_email, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT logged_at) AS BIGINT) AS n_distinct_times,
       CAST(count(DISTINCT request_id) AS BIGINT) AS n_requests
FROM prediction_log
GROUP BY prediction_id
HAVING count(*) > 1
