-- For every exported row and judge, the run's column for that judge and the row's JSON value in it.
WITH objects AS (
    SELECT export_row_id, run_name,
           CASE WHEN json_valid(cells) AND NOT regexp_matches(
                    regexp_replace(cells, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')
                THEN cells END AS doc,
           list_reverse(json_keys(doc)) AS ks, list_reverse(json_extract(doc, '$.*')) AS vs
    FROM result_exports
), headers AS (
    SELECT run_name, list_distinct(flatten(list(ks))) AS names FROM objects GROUP BY run_name
), chosen AS (
    SELECT run_name, judge,
           [name FOR name IN [judge, judge || '/value', 'feedback/' || judge]
                 IF list_contains(names, name)][1] AS source_column
    FROM headers, standard_judges
)
SELECT export_row_id, judge, run_name, source_column,
       nullif(vs[list_position(ks, source_column)]::VARCHAR, 'null') IN ('true', '"pass"') AS passed
FROM objects JOIN chosen USING (run_name)
