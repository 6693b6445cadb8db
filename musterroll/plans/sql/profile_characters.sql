-- uses: worker_cells
SELECT table_name, column_name, unicode(letter) AS code_point, count(*) AS occurrence_count,
       count(DISTINCT row_key) AS value_count
FROM (SELECT *, unnest(regexp_extract_all(text, '(?s).')) AS letter
      FROM worker_cells
      WHERE column_name IN ('contact_value', 'first_name', 'last_name'))
GROUP BY ALL
