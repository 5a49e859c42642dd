-- Percentages are worked out in integers, so that an exact half always goes up.
SELECT sentiment, count(*) AS cnt, (2000 * cnt // sum(cnt) OVER () + 1) // 2 / 10 AS pct
FROM parsed_insights GROUP BY sentiment ORDER BY cnt DESC
