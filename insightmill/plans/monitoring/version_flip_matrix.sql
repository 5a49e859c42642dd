WITH numbered AS (
    SELECT DISTINCT *, dense_rank() OVER (PARTITION BY review_id ORDER BY processed_at) AS k
    FROM parsed_insights
)
SELECT a.prompt_version AS from_version, b.prompt_version AS to_version, count(*) AS step_count,
       count(*) FILTER (a.sentiment IS DISTINCT FROM b.sentiment) AS flips,
       count(*) FILTER (list_sort([a.sentiment, b.sentiment]) = ['negative', 'positive'])
           AS reversals,
       flips / step_count AS flip_rate
FROM numbered a JOIN numbered b ON a.review_id = b.review_id AND a.k + 1 = b.k
WHERE a.review = b.review AND a.insight IS NOT NULL AND b.insight IS NOT NULL
GROUP BY 1, 2
