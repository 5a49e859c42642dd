SELECT new_id AS review_id, ingested_at, min(processed_at) AS answered_at,
       (epoch_us(answered_at) - epoch_us(ingested_at)) // 1000000 AS delay_seconds,
       answered_at IS NOT NULL AS on_time
FROM reviews LEFT JOIN review_insights i ON i.review_id = new_id AND insight IS NOT NULL
    AND processed_at BETWEEN ingested_at AND ingested_at + INTERVAL 48 HOURS
GROUP BY new_id, ingested_at
