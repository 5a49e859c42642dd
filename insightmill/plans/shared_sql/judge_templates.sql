-- Each judge's instructions, cut into fixed texts and the variables between them.
SELECT judge,
       string_split_regex(instructions, '\{\{ *(inputs|outputs|expectations) *\}\}') AS fixed,
       regexp_extract_all(instructions, '\{\{ *(inputs|outputs|expectations) *\}\}', 1) AS names
FROM judges
