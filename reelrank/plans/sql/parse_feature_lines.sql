-- Labelled examples parsed from whitespace feature files (header skipped).
WITH t AS (
  SELECT file, regexp_extract_all(line, '[^ \t\r\n]+') AS f FROM feature_lines WHERE line_no > 1)
SELECT file, f[1] AS row_id, try_cast(f[2] AS DOUBLE) AS label, 2 * try_cast(f[2] AS DOUBLE) - 1 AS y,
       list_transform(f[3:], lambda x: try_cast(x AS DOUBLE)) AS features
FROM t WHERE len(f) > 0
