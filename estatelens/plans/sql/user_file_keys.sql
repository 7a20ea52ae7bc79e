WITH u AS (
  SELECT user_email FROM prediction_log WHERE user_email IS NOT NULL
  UNION
  SELECT user_email FROM score_requests WHERE user_email IS NOT NULL
),
k AS (SELECT user_email, replace(replace(user_email, '@', '_at_'), '.', '_dot_') || '_predictions.json' AS file_key FROM u)
SELECT user_email, file_key, CAST(count(*) OVER (PARTITION BY file_key) AS BIGINT) AS n_sharing FROM k
