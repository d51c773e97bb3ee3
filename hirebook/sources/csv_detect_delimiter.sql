-- The first candidate delimiter that splits each file's first non-blank line
-- into as many fields as the manifest has headers.  Quoted spans are removed
-- before the delimiters are counted.
WITH first AS (
  SELECT file_name, arg_min(text, line_no) AS first_line
  FROM source_lines WHERE text <> '' GROUP BY file_name
),
counts AS (
  SELECT m.file_name, len(m.headers) AS w,
         1 + length(regexp_replace(f.first_line, '(^|,)"([^"]|"")*("|$)', '\1', 'g'))
           - length(replace(regexp_replace(f.first_line, '(^|,)"([^"]|"")*("|$)', '\1', 'g'), ',', '')) AS c_comma,
         1 + length(regexp_replace(f.first_line, '(^|;)"([^"]|"")*("|$)', '\1', 'g'))
           - length(replace(regexp_replace(f.first_line, '(^|;)"([^"]|"")*("|$)', '\1', 'g'), ';', '')) AS c_semi,
         1 + length(regexp_replace(f.first_line, '(^|' || chr(9) || ')"([^"]|"")*("|$)', '\1', 'g'))
           - length(replace(regexp_replace(f.first_line, '(^|' || chr(9) || ')"([^"]|"")*("|$)', '\1', 'g'), chr(9), '')) AS c_tab,
         1 + length(regexp_replace(f.first_line, '(^| )"([^"]|"")*("|$)', '\1', 'g'))
           - length(replace(regexp_replace(f.first_line, '(^| )"([^"]|"")*("|$)', '\1', 'g'), ' ', '')) AS c_space
  FROM load_manifest m LEFT JOIN first f ON m.file_name = f.file_name
)
SELECT file_name,
       CASE WHEN c_comma = w THEN ',' WHEN c_semi = w THEN ';' WHEN c_tab = w THEN chr(9)
            WHEN c_space = w THEN ' ' END AS delimiter
FROM counts
