-- Each CSV file's header against the required columns.
WITH h AS (
  SELECT file_name, string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), ',') AS header,
         ['project', 'subject', 'condition', 'age', 'sex', 'treatment', 'response', 'sample', 'sample_type',
          'time_from_treatment_start', 'b_cell', 'cd8_t_cell', 'cd4_t_cell', 'nk_cell', 'monocyte'] AS req
  FROM csv_drops WHERE line_no = 1
)
SELECT file_name, CAST(len(header) AS BIGINT) AS header_columns,
       list_filter(req, lambda x: NOT list_contains(header, x)) AS missing_columns,
       list_filter(header, lambda x: NOT list_contains(req, x)) AS extra_columns,
       list_filter(header, lambda x: list_contains(req, x)) = list_filter(req, lambda x: list_contains(header, x)) AS same_order
FROM h
