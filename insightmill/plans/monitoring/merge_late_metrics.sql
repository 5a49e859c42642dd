WITH counted AS (
    SELECT review_date, sentiment, 'before' AS moment FROM parsed_insights
    WHERE processed_at::DATE < (SELECT max(processed_at)::DATE FROM review_insights)
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY processed_at DESC) = 1
    UNION ALL SELECT review_date, sentiment, 'after' FROM newest_insights
)
SELECT review_date, sentiment,
       count(*) FILTER (moment = 'before') AS cnt_before,
       count(*) FILTER (moment = 'after') AS cnt_after,
       CASE WHEN cnt_before = 0 THEN 'insert' WHEN cnt_after = 0 THEN 'delete'
            ELSE 'update' END AS change_kind
FROM counted GROUP BY review_date, sentiment HAVING cnt_before <> cnt_after
