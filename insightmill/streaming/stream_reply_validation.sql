SELECT processed_at::DATE AS run_date, count(*) FILTER (readable AND defect IS NULL) AS accepted,
       count(*) - accepted AS quarantined, 4 * quarantined > count(*) AS alert
FROM review_insights LEFT JOIN strict_replies ON raw = insight GROUP BY 1
