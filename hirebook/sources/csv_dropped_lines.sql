-- Non-blank lines with more fields than headers under the detected delimiter.
WITH first AS (
  SELECT file_name, arg_min(text, line_no) AS first_line
  FROM source_lines WHERE text <> '' GROUP BY file_name
),
candidates AS (
  SELECT * FROM (VALUES (1, ','), (2, ';'), (3, chr(9)), (4, ' ')) AS t(rank, d)
),
fits AS (
  SELECT m.file_name, len(m.headers) AS w, c.rank, c.d,
         1 + length(regexp_replace(f.first_line, '(^|' || c.d || ')"([^"]|"")*("|$)', '\1', 'g'))
           - length(replace(regexp_replace(f.first_line, '(^|' || c.d || ')"([^"]|"")*("|$)', '\1', 'g'), c.d, '')) AS n
  FROM load_manifest m JOIN first f ON m.file_name = f.file_name CROSS JOIN candidates c
),
detected AS (
  SELECT file_name, w, arg_min(d, rank) AS d FROM fits WHERE n = w GROUP BY file_name, w
),
counted AS (
  SELECT l.file_name, l.line_no, l.text, x.w,
         1 + length(regexp_replace(l.text, '(^|' || x.d || ')"([^"]|"")*("|$)', '\1', 'g'))
           - length(replace(regexp_replace(l.text, '(^|' || x.d || ')"([^"]|"")*("|$)', '\1', 'g'), x.d, '')) AS field_count
  FROM source_lines l JOIN detected x ON l.file_name = x.file_name
  WHERE l.text <> ''
)
SELECT file_name, line_no, text, CAST(field_count AS INTEGER) AS field_count FROM counted WHERE field_count > w
