"""Reference SQL (DuckDB dialect) for the tab-separated file jobs, over a view named ``tsv_lines``."""

_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_PARSED = f"""
lines AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no, regexp_replace(line, '\\r$', '') AS text
  FROM tsv_lines),
hdr AS (
  SELECT file_path, string_split(text, E'\\t') AS header,
         coalesce(list_position(string_split(text, E'\\t'), 'target'), 0) AS tpos,
         len(string_split(text, E'\\t')) AS ncells
  FROM lines WHERE line_no = 1),
data AS (
  SELECT l.file_path, l.line_no, string_split(l.text, E'\\t') AS cells, h.header, h.tpos, h.ncells
  FROM lines l LEFT JOIN hdr h USING (file_path) WHERE l.line_no > 1 AND l.text <> ''),
checked AS (
  SELECT *,
    CASE WHEN header IS NULL OR tpos = 0 THEN 'no_target'
         WHEN len(cells) <> ncells THEN 'cell_count'
         WHEN NOT coalesce(regexp_full_match(cells[tpos], '{_NUM}')
                           AND try_cast(cells[tpos] AS DOUBLE) IN (0, 1), false) THEN 'bad_label'
         WHEN NOT list_bool_and(list_transform(list_filter(cells, lambda c, i: i <> tpos),
                  lambda c: coalesce(regexp_full_match(c, '{_NUM}') AND isfinite(try_cast(c AS DOUBLE)), false)))
              THEN 'bad_cell'
    END AS reason
  FROM data),
rows AS (
  SELECT file_path, line_no,
         list_transform(list_filter(cells, lambda c, i: i <> tpos), lambda c: CAST(c AS DOUBLE)) AS features,
         CAST(cells[tpos] AS DOUBLE) = 1 AS label
  FROM checked WHERE reason IS NULL)"""

DATASET_LOAD = f"""
WITH {_PARSED}
SELECT file_path, line_no, features, label FROM rows
"""

QUARANTINE = f"""
WITH {_PARSED}
SELECT file_path, line_no, reason FROM checked WHERE reason IS NOT NULL
"""

DATASET_PROFILE = f"""
WITH {_PARSED},
files AS (SELECT DISTINCT file_path FROM tsv_lines),
counts AS (
  SELECT file_path, count_if(reason IS NULL) AS n_rows, count_if(reason IS NOT NULL) AS n_quarantined
  FROM checked GROUP BY ALL),
pos AS (SELECT file_path, count_if(label) AS n_positive FROM rows GROUP BY ALL)
SELECT f.file_path, coalesce(c.n_rows, 0) AS n_rows,
       CAST(CASE WHEN h.tpos > 0 THEN h.ncells - 1 END AS INTEGER) AS n_features,
       coalesce(p.n_positive, 0) AS n_positive, coalesce(c.n_quarantined, 0) AS n_quarantined
FROM files f LEFT JOIN hdr h USING (file_path) LEFT JOIN counts c USING (file_path) LEFT JOIN pos p USING (file_path)
"""

_SEQUENCED = f"""
{_PARSED},
sequenced AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS seq FROM rows)"""

BATCHES = f"""
WITH {_SEQUENCED}
SELECT file_path, line_no, seq, seq // 100 AS batch_id FROM sequenced
"""

_STEPS = f"""
{_PARSED},
cells AS (
  SELECT file_path, line_no, unnest(features) AS value,
         CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS column_index
  FROM rows),
dvals AS (SELECT DISTINCT file_path, column_index, value FROM cells),
ranked AS (
  SELECT *, row_number() OVER w - 1 AS r, value - lag(value) OVER w AS gap,
         count(*) OVER (PARTITION BY file_path, column_index) AS n,
         min(value) OVER (PARTITION BY file_path, column_index) AS vmin,
         max(value) OVER (PARTITION BY file_path, column_index) AS vmax
  FROM dvals WINDOW w AS (PARTITION BY file_path, column_index ORDER BY value)),
min_gaps AS (SELECT file_path, column_index, min(gap) AS m FROM ranked GROUP BY ALL),
regular AS (
  SELECT r.file_path, r.column_index, bool_and(abs(r.gap / g.m - round(r.gap / g.m)) < 1e-3) AS ok, any_value(g.m) AS m
  FROM ranked r JOIN min_gaps g USING (file_path, column_index) WHERE r.gap IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT d.file_path, d.column_index, any_value(d.n) AS n_distinct, any_value(d.vmin) AS vmin, any_value(d.vmax) AS vmax,
         CASE WHEN coalesce(any_value(g.ok), false) AND any_value(d.n) > 1 THEN any_value(g.m) ELSE 0.0 END AS step
  FROM ranked d LEFT JOIN regular g USING (file_path, column_index) GROUP BY ALL),
names AS (
  SELECT file_path, unnest(list_filter(header, lambda c, i: i <> tpos)) AS column_name,
         CAST(generate_subscripts(list_filter(header, lambda c, i: i <> tpos), 1) - 1 AS INTEGER) AS column_index
  FROM hdr WHERE tpos > 0)"""

DISCRETE_STEP = f"""
WITH {_STEPS}
SELECT s.file_path, s.column_index, n.column_name, s.n_distinct, s.step
FROM steps s JOIN names n USING (file_path, column_index)
"""

CYCLICAL_ENCODE = f"""
WITH {_STEPS},
angles AS (
  SELECT r.file_path, r.column_index, r.value,
         CASE WHEN s.step > 0 THEN 2 * pi() * r.r / s.n_distinct
              WHEN s.vmax > s.vmin THEN 2 * pi() * (r.value - s.vmin) / (s.vmax - s.vmin)
              ELSE 0.0 END AS angle
  FROM ranked r JOIN steps s USING (file_path, column_index))
SELECT c.file_path, c.line_no, c.column_index, sin(a.angle) AS sin, cos(a.angle) AS cos
FROM cells c JOIN angles a USING (file_path, column_index, value)
"""

KNN_ACCURACY = f"""
WITH {_PARSED},
pairs AS (
  SELECT q.file_path, q.line_no, q.label AS q_label, c.line_no AS c_line, c.label AS c_label,
         sqrt(list_sum(list_transform(range(1, len(q.features) + 1),
              lambda i: (q.features[i] - c.features[i]) ** 2))) AS distance
  FROM rows q JOIN rows c USING (file_path)),
neighbours AS (
  SELECT *, row_number() OVER (PARTITION BY file_path, line_no ORDER BY distance, c_line) AS rank
  FROM pairs QUALIFY rank <= 9),
votes AS (
  SELECT file_path, line_no, q_label, c_label, count(*) AS c, max(rank) AS r FROM neighbours GROUP BY ALL),
predictions AS (
  SELECT file_path, line_no, q_label AS label, arg_max(c_label, c * 1000 - r) AS prediction FROM votes GROUP BY ALL)
SELECT file_path, count(*) AS n, count_if(prediction = label) AS n_correct,
       count_if(prediction = label) / count(*) AS accuracy
FROM predictions GROUP BY ALL
"""
