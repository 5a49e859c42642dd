SELECT review_date, count(*) AS cnt,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (NOT is_valid) AS unusable,
       (2000 * negative // cnt + 1) // 2 / 10 AS negative_pct
FROM parsed_insights GROUP BY review_date
