WITH answers AS (
    SELECT sent_review AS review, sent_version, answer, answered_sentiment,
           sent_version = production AS by_production, sent_version = staging AS by_staging
    FROM dry_runs, extractor_aliases
),
daily AS (
    SELECT review, prompt_version, CASE WHEN is_valid THEN sentiment END AS sentiment
    FROM newest_insights
    UNION ALL
    SELECT r.review, (SELECT production FROM extractor_aliases), answered_sentiment
    FROM newest_reviews r LEFT JOIN answers a ON a.review = r.review AND by_production
    WHERE review_id NOT IN (SELECT review_id FROM review_insights)
),
retried AS (
    SELECT t.review, if(answered_sentiment IS NULL, prompt_version, sent_version) AS prompt_version,
           coalesce(sentiment, answered_sentiment) AS sentiment
    FROM daily t LEFT JOIN answers a ON a.review = if(sentiment IS NULL, t.review, NULL)
        AND by_production
),
switched AS (
    SELECT if(answer IS NULL OR prompt_version = sent_version, sentiment, answered_sentiment)
               AS sentiment
    FROM retried t LEFT JOIN answers a ON a.review = t.review AND by_staging
),
states AS (
    SELECT 'daily' AS reached, sentiment FROM daily
    UNION ALL SELECT 'retry', sentiment FROM retried
    UNION ALL SELECT 'switch', sentiment FROM switched
    UNION ALL SELECT 'deploy', answered_sentiment
    FROM newest_reviews r LEFT JOIN answers a ON a.review = r.review AND by_staging
)
SELECT stage,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(reached) - count(sentiment) AS unusable
FROM (VALUES ('daily'), ('retry'), ('switch'), ('deploy')) stages(stage)
LEFT JOIN states ON reached = stage
GROUP BY stage
