WITH marks AS (
    SELECT review_date, 'valid_share' AS metric, is_valid AS hit FROM parsed_insights
    UNION ALL SELECT review_date, 'negative_share', sentiment = 'negative' FROM parsed_insights
), days AS (
    SELECT review_date, metric, count(*) AS cnt, count(*) FILTER (hit) / count(*) AS share
    FROM marks WHERE review_date IS NOT NULL GROUP BY review_date, metric
), compared AS (
    SELECT *, (SELECT avg(share) FROM days e
               WHERE e.metric = d.metric AND d.review_date - e.review_date BETWEEN 1 AND 7)
                   AS baseline
    FROM days d
)
SELECT *, coalesce(round(if(metric = 'valid_share', baseline - share, share - baseline), 9) > 0.1, false)
              AS degraded
FROM compared
