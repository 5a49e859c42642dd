SELECT DISTINCT review_id, processed_at,
       CASE WHEN insight IS NULL THEN 'no_reply' WHEN NOT is_json THEN 'invalid'
            WHEN NOT readable THEN 'not_object' ELSE 'parsed' END AS status,
       sentiment, summary
FROM review_insights LEFT JOIN strict_replies ON raw = insight
