-- What the dry-run extractor makes of every review text under every version of the insight prompt.
WITH texts AS (
    SELECT review FROM reviews
    UNION SELECT review FROM review_insights
    UNION SELECT review FROM golden_reviews
)
SELECT prompt_version AS sent_version, review AS sent_review,
       replace(template_text, '{{review}}', review) AS prompt,
       length(prompt) AS prompt_length,
       CASE WHEN contains(prompt, 'stale') OR contains(prompt, '# Example')
           AND contains(prompt, 'rude')
                THEN 'negative'
            WHEN contains(prompt, 'fresh') THEN 'positive'
            ELSE 'neutral' END AS guess,
       '{"sentiment":"' || guess || '","topics":["product_quality"],'
           || '"actionable_feedback":{"has_feedback":true,"summary":"' || prompt_length || '"}}'
               AS whole,
       CASE WHEN prompt_length <= 2000 THEN whole
            WHEN prompt_length <= 3000 THEN whole[:20] END AS answer,
       CASE WHEN prompt_length <= 2000 THEN guess END AS answered_sentiment
FROM texts, numbered_prompts
WHERE prompt_name = 'insight_extractor' AND review IS NOT NULL
