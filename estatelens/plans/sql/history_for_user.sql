WITH busiest AS (
  SELECT user_email FROM prediction_log GROUP BY user_email
  ORDER BY count(*) DESC, user_email COLLATE "C" LIMIT 1
)
SELECT prediction_id, logged_at, predicted_price, input_parameters, request_id
FROM prediction_log WHERE user_email = (SELECT user_email FROM busiest)
