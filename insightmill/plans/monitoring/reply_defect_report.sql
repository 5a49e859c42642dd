SELECT prompt_version,
       CASE WHEN insight IS NULL THEN 'no_reply'
            WHEN starts_with(insight, '```') THEN 'fenced'
            WHEN s.defect IS NOT NULL THEN s.defect
            WHEN len(topics) = 0
              OR NOT list_has_all(['product_quality', 'service', 'price', 'atmosphere'], topics)
                THEN 'off_list_topics'
            ELSE 'none' END AS defect,
       count(*) AS cnt, cnt / sum(cnt) OVER (PARTITION BY prompt_version) AS share
FROM review_insights LEFT JOIN strict_replies s ON raw = insight GROUP BY 1, 2
