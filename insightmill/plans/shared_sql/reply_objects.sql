-- Every distinct reply text with the JSON values of the insight's fields, taken from the object it
-- starts with. DuckDB's own parser takes trailing commas and prefers the first of a repeated key.
-- `ks` and `vs` are the object's keys and values, the last one first.
WITH texts AS (
    SELECT insight AS raw FROM review_insights UNION SELECT reply FROM eval_outputs
    UNION SELECT response FROM trace_spans
    UNION SELECT request FROM trace_spans WHERE span_type = 'chain'
), tokenized AS (
    SELECT raw, regexp_extract_all(
        raw, '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^{}"'']+|.') AS tokens
    FROM texts
), leading_object AS (
    SELECT raw,
           [CASE t WHEN '{' THEN 1 WHEN '}' THEN -1 END FOR t IN tokens] AS steps,
           tokens[:list_position([list_sum(steps[:i]) FOR i IN range(1, len(steps) + 1)], 0)]
               AS kept
    FROM tokenized
), requoted AS (
    SELECT raw, array_to_string([
        CASE WHEN t LIKE '''%''' THEN '"' || replace(replace(t[2:-2], '\"', '"'), '"', '\"') || '"'
             ELSE t END FOR t IN kept], '') AS candidate
    FROM leading_object
), documents AS (
    SELECT raw,
           json_valid(raw) AND NOT regexp_matches(
               regexp_replace(raw, '"(?:[^"\\]|\\.)*"', '0', 'g'),
               '(?i),\s*[}\]]|nan|inf') AS is_json,
           CASE WHEN regexp_matches(raw, '^[ \t\r\n]*\{') AND json_valid(candidate)
                 AND NOT regexp_matches(
                     regexp_replace(candidate, '"(?:[^"\\]|\\.)*"', '0', 'g'), ',\s*[}\]]')
                THEN candidate END AS doc
    FROM requoted
), members AS (
    SELECT raw, is_json, doc IS NOT NULL AS has_object,
           list_reverse(json_keys(doc)) AS ks, list_reverse(json_extract(doc, '$.*')) AS vs,
           vs[list_position(ks, 'actionable_feedback')] AS feedback,
           list_reverse(json_keys(feedback)) AS fks,
           list_reverse(json_extract(feedback, '$.*')) AS fvs
    FROM documents
)
SELECT raw, is_json, has_object, ks, vs,
       vs[list_position(ks, 'sentiment')] AS sentiment_json,
       vs[list_position(ks, 'topics')] AS topics_json,
       fvs[list_position(fks, 'has_feedback')] AS has_feedback_json,
       fvs[list_position(fks, 'summary')] AS summary_json
FROM members
