SELECT if(r.review_id IS NULL, i.franchiseid, r.franchiseid) AS franchiseid,
       CASE WHEN i.review_id IS NULL THEN 'missing'
            WHEN r.review_id IS NULL THEN 'orphan'
            WHEN r.review IS DISTINCT FROM i.review THEN 'edited'
            WHEN insight IS NULL THEN 'failed'
            WHEN prompt_version = (SELECT production FROM extractor_aliases) THEN 'current'
            ELSE 'outdated' END AS status,
       count(*) AS cnt,
       min(if(r.review_id IS NULL, i.review_date, r.review_date)) AS oldest_date
FROM newest_reviews r FULL JOIN newest_insights i ON r.review_id = i.review_id
GROUP BY 1, 2
