"""Reference SQL (DuckDB dialect) for the stored-classifier jobs."""

from .grid_sql import _DAY_ENCODER, _STREAM

_CHECK = """
m AS (SELECT model_id, lower(trim(kernel)) AS kernel_name, n_features, gamma, degree, coef0, intercept FROM svm_models),
c AS (
  SELECT s.model_id, count(*) AS n_support, count_if(coalesce(len(s.features), -1) <> m.n_features) AS n_bad
  FROM support_vectors s JOIN m USING (model_id) GROUP BY ALL),
checked AS (
  SELECT m.*, coalesce(c.n_support, 0) AS n_support, coalesce(c.n_bad, 0) AS n_bad,
         CASE WHEN m.kernel_name NOT IN ('linear', 'rbf', 'poly', 'sigmoid') THEN 'unknown_kernel'
              WHEN coalesce(c.n_bad, 0) > 0 THEN 'bad_vector'
              WHEN coalesce(c.n_support, 0) = 0 THEN 'no_support' END AS reason
  FROM m LEFT JOIN c USING (model_id))"""

SVM_MODEL_CHECK = f"""
WITH {_CHECK}
SELECT model_id, kernel_name, n_support, n_bad, reason IS NULL AS valid, reason FROM checked
"""

_KERNEL_TERMS = f"""
{_CHECK},
sv AS (
  SELECT s.model_id, s.features AS v, s.dual_coef, k.kernel_name, k.gamma, k.degree, k.coef0, k.intercept
  FROM support_vectors s JOIN checked k USING (model_id) WHERE k.reason IS NULL),
terms AS (
  SELECT sv.model_id, st.*, sv.intercept,
         sv.dual_coef * CASE sv.kernel_name
           WHEN 'linear' THEN list_inner_product(st.features, sv.v)
           WHEN 'rbf' THEN exp(-sv.gamma * list_distance(st.features, sv.v) ** 2)
           WHEN 'poly' THEN pow(sv.gamma * list_inner_product(st.features, sv.v) + sv.coef0, sv.degree)
           ELSE tanh(sv.gamma * list_inner_product(st.features, sv.v) + sv.coef0) END AS t
  FROM stream st, sv)"""

_SCORES = f"""
{_STREAM},
{_KERNEL_TERMS},
scores AS (
  SELECT model_id, feed_id, line_no, any_value(label) AS label, any_value(exchange) AS exchange,
         sum(t) + any_value(intercept) AS decision
  FROM terms GROUP BY model_id, feed_id, line_no)"""

SVM_PREDICT = f"""
WITH {_SCORES}
SELECT model_id, feed_id, line_no, decision, decision > 0 AS prediction FROM scores
"""

SVM_MODEL_ACCURACY = f"""
WITH {_SCORES}
SELECT model_id, exchange, count(*) AS n, count_if((decision > 0) = label) AS n_correct,
       count_if((decision > 0) = label) / count(*) AS accuracy
FROM scores GROUP BY ALL
"""

LIVE_PREDICTIONS = f"""
WITH {_DAY_ENCODER},
stream AS (
  SELECT DISTINCT t.feed_id, t.line_no, t.received_at AT TIME ZONE 'UTC' AS received_at,
         [sin(e.angle), cos(e.angle), t.period, t.demand_a, t.price_b, t.demand_b, t.transfer] AS features
  FROM grid_ticks t JOIN encoder e ON e.day = t.day
  WHERE t.period IS NOT NULL AND t.demand_a IS NOT NULL AND t.price_b IS NOT NULL
    AND t.demand_b IS NOT NULL AND t.transfer IS NOT NULL),
{_KERNEL_TERMS}
SELECT model_id, feed_id, line_no, received_at, sum(t) + any_value(intercept) AS decision,
       sum(t) + any_value(intercept) > 0 AS prediction
FROM terms GROUP BY model_id, feed_id, line_no, received_at
"""
