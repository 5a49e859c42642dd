SELECT if(p.answer IS NULL, 'failed', coalesce(p.answered_sentiment, 'unreadable'))
           AS production_result,
       if(s.answer IS NULL, 'failed', coalesce(s.answered_sentiment, 'unreadable'))
           AS staging_result,
       count(*) AS cnt,
       (2000 * cnt // sum(cnt) OVER () + 1) // 2 / 10 AS pct
FROM (SELECT * FROM newest_reviews, extractor_aliases)
JOIN dry_runs p ON p.sent_review = review AND p.sent_version = production
JOIN dry_runs s ON s.sent_review = review AND s.sent_version = staging
GROUP BY 1, 2
