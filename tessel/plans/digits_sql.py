"""Reference SQL (DuckDB dialect) for the digit-image jobs, over a view named ``digit_images``."""

_VALID = """
valid AS (
  SELECT image_id, split, CAST(label AS INTEGER) AS label, height, width, pixels FROM digit_images
  WHERE label IS NOT NULL AND pixels IS NOT NULL AND len(pixels) = height * width)"""


def _chosen(labels) -> str:
    items = ", ".join(str(int(x)) for x in labels)
    return f"""
{_VALID},
chosen AS (SELECT * FROM valid WHERE label IN ({items}))"""


_ALL = _chosen(range(10))
_PAIR = _chosen((2, 8))

SET_LOAD = f"""
WITH {_ALL}
SELECT image_id, split, label, height, width, pixels FROM chosen
"""

BINARIZE = f"""
WITH {_ALL}
SELECT image_id, split, label, list_transform(pixels, lambda v: v >= 0.5) AS pixels FROM chosen
"""

PIXELS_LONG = f"""
WITH {_ALL},
px AS (SELECT image_id, width, unnest(pixels) AS value, generate_subscripts(pixels, 1) - 1 AS i FROM chosen)
SELECT image_id, CAST(i // width AS INTEGER) AS row, CAST(i % width AS INTEGER) AS col, value FROM px
"""

SELECT_INSTANCES = f"""
WITH {_ALL},
train AS (SELECT image_id, label, row_number() OVER (ORDER BY image_id) - 1 AS position FROM chosen WHERE split = 'train'),
picks AS (SELECT * FROM (VALUES (0, 5), (1, 0), (2, 5), (3, 2)) AS p(out_pos, position))
SELECT CAST(p.out_pos AS BIGINT) AS out_pos, CAST(p.position AS BIGINT) AS position, t.image_id, t.label
FROM picks p JOIN train t ON t.position = p.position
"""

CONCAT_SPLITS = f"""
WITH {_ALL}
SELECT row_number() OVER (ORDER BY CASE WHEN split = 'train' THEN 0 ELSE 1 END, image_id) - 1 AS seq,
       image_id, split, label
FROM chosen WHERE split IN ('train', 'test')
"""


def _templates(chosen: str) -> str:
    return f"""
{chosen},
train AS (SELECT * FROM chosen WHERE split = 'train'),
px AS (SELECT label, unnest(pixels) AS v, generate_subscripts(pixels, 1) AS i FROM train),
means AS (SELECT label, i, avg(CAST(v AS DOUBLE)) AS m FROM px GROUP BY ALL),
mean_lists AS (SELECT label, list(m ORDER BY i) AS pixels FROM means GROUP BY label),
heads AS (SELECT label, count(*) AS n, min(image_id) AS first_id FROM train GROUP BY label),
templates AS (
  SELECT h.label, CAST(row_number() OVER (ORDER BY first_id) - 1 AS INTEGER) AS template_order, h.n, m.pixels
  FROM heads h JOIN mean_lists m USING (label))"""


CLASS_TEMPLATES = f"""
WITH {_templates(_ALL)}
SELECT label, template_order, n, pixels FROM templates
"""

_DISTANCES = f"""
{_templates(_ALL)},
distances AS (
  SELECT c.image_id, t.label AS template_label, t.template_order,
         sqrt(list_sum(list_transform(range(1, len(c.pixels) + 1),
              lambda i: (CAST(c.pixels[i] AS DOUBLE) - t.pixels[i]) ** 2))) AS distance
  FROM chosen c, templates t)"""

TEMPLATE_DISTANCES = f"""
WITH {_DISTANCES}
SELECT image_id, template_label, distance FROM distances
"""

NEAREST_TEMPLATE_ACCURACY = f"""
WITH {_DISTANCES},
best AS (
  SELECT image_id, template_label AS prediction FROM distances
  QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY distance, template_order) = 1)
SELECT c.split, count(*) AS n, count_if(b.prediction = c.label) AS n_correct,
       count_if(b.prediction = c.label) / count(*) AS accuracy
FROM best b JOIN chosen c USING (image_id) GROUP BY c.split
"""

_BINARY = f"""
{_templates(_PAIR)},
patterns AS (SELECT label, template_order, list_transform(pixels, lambda v: v >= 0.5) AS pixels FROM templates),
bin_images AS (SELECT image_id, split, label, width, list_transform(pixels, lambda v: v >= 0.5) AS pixels FROM chosen)"""

TEMPLATE_MATCH = f"""
WITH {_BINARY},
uniq AS (SELECT pixels, arg_max(label, template_order) AS label FROM patterns GROUP BY pixels)
SELECT b.image_id, b.split, b.label, coalesce(u.label, -1) AS prediction, u.label IS NOT NULL AS matched
FROM bin_images b LEFT JOIN uniq u ON u.pixels = b.pixels
"""

MASK_RIGHT = f"""
WITH {_ALL}
SELECT image_id,
       list_transform(range(0, len(pixels)),
         lambda i: pixels[i + 1] >= 0.5 AND (i % width) < round_even(width * 0.75, 0)) AS pixels
FROM chosen
"""

HOPFIELD_WEIGHTS = f"""
WITH {_BINARY},
x AS (SELECT label, unnest(pixels) AS v, generate_subscripts(pixels, 1) - 1 AS i FROM patterns),
n AS (SELECT count(*) AS n FROM patterns)
SELECT CAST(a.i AS INTEGER) AS i, CAST(b.i AS INTEGER) AS j,
       CASE WHEN a.i = b.i THEN 0.0
            ELSE sum(CASE WHEN a.v = b.v THEN 1 ELSE -1 END) / any_value(n.n) END AS weight
FROM x a JOIN x b USING (label), n GROUP BY a.i, b.i
"""

_FIELDS = f"""
{_BINARY},
bipolar_patterns AS (
  SELECT template_order, list_transform(pixels, lambda v: CASE WHEN v THEN 1 ELSE -1 END) AS x FROM patterns),
states AS (
  SELECT image_id, list_transform(pixels, lambda v: CASE WHEN v THEN 1 ELSE -1 END) AS s FROM bin_images),
dots AS (
  SELECT image_id, s, x, list_sum(list_transform(range(1, len(s) + 1), lambda i: x[i] * s[i])) AS d
  FROM states, bipolar_patterns),
terms AS (SELECT image_id, s, x, d, unnest(range(1, len(s) + 1)) AS i FROM dots),
fields AS (
  SELECT image_id, i, sum(x[i] * d) - (SELECT count(*) FROM bipolar_patterns) * any_value(s[i]) AS f
  FROM terms GROUP BY image_id, i)"""

HOPFIELD_STEP = f"""
WITH {_FIELDS}
SELECT image_id, list(f >= 0 ORDER BY i) AS pixels FROM fields GROUP BY image_id
"""

HOPFIELD_STEP_REAL = f"""
WITH {_FIELDS}
SELECT image_id, list(CAST(sign(f) AS DOUBLE) ORDER BY i) AS state FROM fields GROUP BY image_id
"""

_NEIGHBOURS = f"""
{_ALL},
pairs AS (
  SELECT q.image_id AS test_id, c.image_id AS train_id, c.label AS n_label,
         sqrt(list_sum(list_transform(range(1, len(q.pixels) + 1),
              lambda i: (CAST(q.pixels[i] AS DOUBLE) - CAST(c.pixels[i] AS DOUBLE)) ** 2))) AS distance
  FROM chosen q, chosen c WHERE q.split = 'test' AND c.split = 'train'),
neighbours AS (
  SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY distance, train_id) AS rank
  FROM pairs QUALIFY rank <= 9),
votes AS (SELECT test_id, n_label, count(*) AS c, max(rank) AS r FROM neighbours GROUP BY ALL),
predictions AS (
  SELECT v.test_id, q.label, CAST(arg_max(v.n_label, v.c * 1000 - v.r) AS INTEGER) AS prediction
  FROM votes v JOIN chosen q ON q.image_id = v.test_id GROUP BY v.test_id, q.label)"""

KNN_JOIN = f"""
WITH {_NEIGHBOURS}
SELECT test_id, CAST(rank AS INTEGER) AS rank, train_id, distance FROM neighbours
"""

KNN_PREDICT = f"""
WITH {_NEIGHBOURS}
SELECT test_id, label, prediction FROM predictions
"""

KNN_ACCURACY = f"""
WITH {_NEIGHBOURS}
SELECT count(*) AS n, count_if(prediction = label) AS n_correct, count_if(prediction = label) / count(*) AS accuracy
FROM predictions
"""
