SELECT new_id AS review_id, franchiseid, review_date, review[:200] AS preview
FROM reviews ORDER BY new_id, ingested_at LIMIT 50
