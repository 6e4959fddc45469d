"""Reference SQL (DuckDB dialect) for the feed jobs, over views named after the raw tables.

Each constant states in plain SQL what the matching job in ``grid.py`` returns; tests run
both and compare. The SQL is written for clarity on small data, not for scale.
"""

_DEDUP = """
ticks_1 AS (
  SELECT * FROM grid_ticks
  QUALIFY row_number() OVER (PARTITION BY feed_id, line_no ORDER BY received_at) = 1),
labels_1 AS (
  SELECT * FROM grid_labels
  QUALIFY row_number() OVER (PARTITION BY feed_id, line_no ORDER BY received_at) = 1)"""

_DAY_ENCODER = """
days AS (SELECT DISTINCT CAST(day AS DOUBLE) AS v FROM grid_ticks WHERE day IS NOT NULL),
ranked AS (
  SELECT v, row_number() OVER (ORDER BY v) - 1 AS r, count(*) OVER () AS n,
         min(v) OVER () AS vmin, max(v) OVER () AS vmax FROM days),
gaps AS (SELECT v - lag(v) OVER (ORDER BY v) AS g FROM days),
min_gap AS (SELECT min(g) AS m FROM gaps),
regular AS (
  SELECT coalesce(bool_and(abs(g / m - round(g / m)) < 1e-3), false) AS ok
  FROM gaps, min_gap WHERE g IS NOT NULL),
step AS (
  SELECT CASE WHEN ok AND (SELECT count(*) FROM days) > 1 THEN m ELSE 0.0 END AS step
  FROM regular, min_gap),
encoder AS (
  SELECT CAST(v AS INTEGER) AS day, step,
         CASE WHEN step > 0 THEN 2 * pi() * r / n
              WHEN vmax > vmin THEN 2 * pi() * (v - vmin) / (vmax - vmin)
              ELSE 0.0 END AS angle
  FROM ranked, step)"""

DAY_ENCODER = f"""
WITH {_DAY_ENCODER}
SELECT day, step, angle, sin(angle) AS sin, cos(angle) AS cos FROM encoder
"""

_PAIRED = f"""
{_DEDUP},
paired AS (
  SELECT coalesce(t.feed_id, l.feed_id) AS feed_id, coalesce(t.line_no, l.line_no) AS line_no,
         t.exchange, t.day, t.period, t.demand_a, t.price_b, t.demand_b, t.transfer, l.label,
         CASE WHEN l.feed_id IS NULL THEN 'no_label'
              WHEN t.feed_id IS NULL THEN 'no_reading'
              WHEN l.label IS NULL OR l.label NOT IN (0, 1) THEN 'bad_label'
              WHEN t.day IS NULL OR t.period IS NULL OR t.demand_a IS NULL OR t.price_b IS NULL
                   OR t.demand_b IS NULL OR t.transfer IS NULL THEN 'missing_value'
         END AS reason
  FROM ticks_1 t FULL OUTER JOIN labels_1 l ON t.feed_id = l.feed_id AND t.line_no = l.line_no)"""

QUARANTINE = f"""
WITH {_PAIRED}
SELECT feed_id, line_no, reason FROM paired WHERE reason IS NOT NULL
"""

_STREAM = f"""
{_PAIRED},
{_DAY_ENCODER},
stream AS (
  SELECT p.feed_id, p.line_no, p.exchange,
         row_number() OVER (PARTITION BY p.feed_id ORDER BY p.line_no) - 1 AS seq,
         [sin(e.angle), cos(e.angle), p.period, p.demand_a, p.price_b, p.demand_b, p.transfer] AS features,
         p.label = 1 AS label
  FROM paired p JOIN encoder e ON e.day = p.day
  WHERE p.reason IS NULL)"""

ENCODED_STREAM = f"""
WITH {_STREAM}
SELECT feed_id, line_no, seq, features, label FROM stream
"""

_SPLIT = f"""
{_STREAM},
split AS (
  SELECT *, CASE WHEN seq >= 1000 THEN (seq - 1000) // 500 END AS batch_id FROM stream)"""

STREAM_SPLIT = f"""
WITH {_SPLIT}
SELECT feed_id, line_no, seq, batch_id FROM split
"""

BATCH_SIZES = f"""
WITH {_SPLIT}
SELECT feed_id, batch_id, count(*) AS n FROM split WHERE batch_id IS NOT NULL GROUP BY ALL
"""

_MEMORY = f"""
{_SPLIT},
batches AS (SELECT DISTINCT feed_id, batch_id FROM split WHERE batch_id IS NOT NULL),
memory AS (
  SELECT b.feed_id, b.batch_id, s.line_no, s.seq, s.features, s.label
  FROM batches b JOIN stream s
    ON s.feed_id = b.feed_id AND s.seq >= b.batch_id * 500 AND s.seq < b.batch_id * 500 + 1000)"""

SLIDING_MEMORY = f"""
WITH {_MEMORY}
SELECT feed_id, batch_id, line_no, seq FROM memory
"""

_NEIGHBOURS = f"""
{_MEMORY},
pairs AS (
  SELECT q.feed_id, q.line_no, q.batch_id, q.label AS q_label,
         m.seq AS m_seq, m.line_no AS m_line_no, m.label AS m_label,
         sqrt(list_sum(list_transform(range(1, 8), lambda i: (q.features[i] - m.features[i]) ** 2))) AS distance
  FROM split q JOIN memory m ON m.feed_id = q.feed_id AND m.batch_id = q.batch_id
  WHERE q.batch_id IS NOT NULL),
neighbours AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, line_no ORDER BY distance, m_seq) AS rank
  FROM pairs QUALIFY rank <= 9),
votes AS (
  SELECT feed_id, line_no, batch_id, q_label, m_label, count(*) AS c, max(rank) AS r
  FROM neighbours GROUP BY ALL),
predictions AS (
  SELECT feed_id, line_no, batch_id, q_label AS label, arg_max(m_label, c * 1000 - r) AS prediction
  FROM votes GROUP BY ALL)"""

KNN_NEIGHBOURS = f"""
WITH {_NEIGHBOURS}
SELECT feed_id, line_no, CAST(rank AS INTEGER) AS rank, m_line_no AS neighbour_line_no, distance
FROM neighbours
"""

KNN_PREDICTIONS = f"""
WITH {_NEIGHBOURS}
SELECT feed_id, line_no, batch_id, prediction, label FROM predictions
"""

KNN_ACCURACY = f"""
WITH {_NEIGHBOURS}
SELECT feed_id, batch_id, count(*) AS n, count_if(prediction = label) AS n_correct,
       count_if(prediction = label) / count(*) AS accuracy
FROM predictions GROUP BY ALL
"""

FEED_KNN_SUMMARY = f"""
WITH {_NEIGHBOURS},
per_batch AS (
  SELECT feed_id, batch_id, count(*) AS n, count_if(prediction = label) AS n_correct
  FROM predictions GROUP BY ALL),
exchanges AS (SELECT feed_id, min(exchange) AS exchange FROM grid_ticks GROUP BY ALL)
SELECT b.feed_id, e.exchange, count(*) AS batches, sum(n) AS n, sum(n_correct) AS n_correct,
       sum(n_correct) / sum(n) AS accuracy, avg(n_correct / n) AS mean_batch_accuracy
FROM per_batch b LEFT JOIN exchanges e USING (feed_id) GROUP BY b.feed_id, e.exchange
"""
