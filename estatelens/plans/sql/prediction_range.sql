SELECT CAST(count(predicted_price) AS BIGINT) AS n_priced, min(predicted_price) AS pred_min,
       max(predicted_price) AS pred_max, avg(predicted_price) AS pred_mean
FROM prediction_log
