SELECT user_email, CAST(count(*) AS BIGINT) AS n_records, CAST(count(predicted_price) AS BIGINT) AS n_priced,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at, avg(predicted_price) AS mean_price
FROM prediction_log
GROUP BY user_email
