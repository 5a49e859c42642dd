WITH labelled AS (
    SELECT review_date, 'sentiment' AS metric, sentiment AS label FROM parsed_insights
    UNION ALL SELECT review_date, 'topic', unnest(topics) FROM parsed_insights
)
SELECT review_date, metric, label, count(*) AS cnt,
       (2000 * cnt // sum(cnt) OVER (PARTITION BY review_date, metric) + 1) // 2 / 10 AS pct
FROM labelled GROUP BY review_date, metric, label
