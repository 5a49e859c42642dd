WITH mentions AS (
    SELECT *, date_trunc('month', review_date)::DATE AS month_start
    FROM newest_insights JOIN known_topics ON list_contains(topics, topic)
)
SELECT CASE grouping(franchiseid, month_start) WHEN 3 THEN 'chain' WHEN 1 THEN 'shop'
            ELSE 'shop_month' END AS grain,
       topic, franchiseid, month_start, count(*) AS review_count,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative,
       count(*) FILTER (has_feedback) AS with_feedback
FROM mentions GROUP BY topic, ROLLUP (franchiseid, month_start)
