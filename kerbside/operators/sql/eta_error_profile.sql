-- Scored predictions per horizon with interpolated p10, median and p90 error.
SELECT
    horizon,
    count(*) AS n_scored,
    quantile_cont(CAST(error_minutes AS DOUBLE), 0.1) AS p10,
    quantile_cont(CAST(error_minutes AS DOUBLE), 0.5) AS median,
    quantile_cont(CAST(error_minutes AS DOUBLE), 0.9) AS p90
FROM score_predictions
WHERE error_minutes IS NOT NULL
GROUP BY horizon
