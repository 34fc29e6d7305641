"""DuckDB reference queries used by the tests to verify the evaluation jobs."""

_COMPLETE_PREDICTIONS = """
SELECT DISTINCT * FROM scored_samples WHERE actual IS NOT NULL AND predicted IS NOT NULL
"""

_CLASSES = f"SELECT DISTINCT model_id, unnest([actual, predicted]) AS class_name FROM ({_COMPLETE_PREDICTIONS})"

_CLASS_OUTCOMES = f"""
SELECT model_id, class_name,
       count(*) FILTER (actual = class_name AND predicted = class_name) AS tp,
       count(*) FILTER (actual <> class_name AND predicted = class_name) AS fp,
       count(*) FILTER (actual = class_name AND predicted <> class_name) AS fn,
       count(*) FILTER (actual <> class_name AND predicted <> class_name) AS tn,
       count(*) AS n, (tp + fn) / n AS a, (tp + fp) / n AS p
FROM ({_COMPLETE_PREDICTIONS}) JOIN ({_CLASSES}) USING (model_id)
GROUP BY model_id, class_name
"""

CONFUSION_CELLS = f"""
SELECT model_id, actual, predicted, count(sample_id) AS n,
       n / nullif(sum(n) OVER (PARTITION BY model_id, actual), 0) AS row_share
FROM ({_CLASSES}) AS down(model_id, actual)
JOIN ({_CLASSES}) AS across(model_id, predicted) USING (model_id)
LEFT JOIN ({_COMPLETE_PREDICTIONS}) USING (model_id, actual, predicted)
GROUP BY model_id, actual, predicted
"""

CLASSIFICATION_REPORTS = f"""
WITH scores AS (
    SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
           2 * tp / (2 * tp + fp + fn) AS f1_score
    FROM ({_CLASS_OUTCOMES})
)
SELECT model_id, 'class' AS row_kind, class_name, precision_score, recall_score, f1_score,
       tp + fn AS support
FROM scores
UNION ALL
SELECT model_id, 'accuracy', '', sum(tp / n), sum(tp / n), sum(tp / n), n
FROM scores GROUP BY model_id, n
UNION ALL
SELECT model_id, 'macro avg', '', avg(precision_score), avg(recall_score), avg(f1_score), n
FROM scores GROUP BY model_id, n
UNION ALL
SELECT model_id, 'weighted avg', '', sum(a * precision_score), sum(a * recall_score),
       sum(a * f1_score), n
FROM scores GROUP BY model_id, n
"""

CLASS_STATISTICS = f"""
SELECT model_id, class_name, tp, fp, fn, tn,
       tp / nullif(tp + fn, 0) AS tpr, tn / nullif(tn + fp, 0) AS tnr,
       tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv,
       1 - tpr AS fnr, 1 - tnr AS fpr, 1 - ppv AS fdr, 1 - npv AS false_omission,
       (tp + tn) / n AS accuracy, a AS prevalence, a * p AS random_accuracy,
       tp / (tp + fp + fn) AS jaccard,
       1.25 * tp / (1.25 * tp + 0.25 * fn + fp) AS f_half,
       2 * tp / (2 * tp + fn + fp) AS f1, 5 * tp / (5 * tp + 4 * fn + fp) AS f2,
       (tp * tn - fp * fn) / nullif(sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc,
       tpr + tnr - 1 AS informedness, ppv + npv - 1 AS markedness, sqrt(ppv * tpr) AS g_measure,
       tpr / nullif(fpr, 0) AS plr, fnr / nullif(tnr, 0) AS nlr, plr / nullif(nlr, 0) AS dor
FROM ({_CLASS_OUTCOMES})
"""

AGREEMENT_STATISTICS = f"""
WITH sums AS (
    SELECT model_id, n, sum(fn)::BIGINT AS n_errors, sum(tp) / n AS accuracy, count(*) AS k,
           sqrt(accuracy * (1 - accuracy) / n) AS se, sum(a * p) AS cohen,
           sum(((a + p) / 2) ** 2) AS scott,
           sum((a + p) / 2 * (1 - (a + p) / 2)) / nullif(k - 1, 0) AS gwet,
           (1 - sum(a * a)) * (1 - sum(p * p)) AS spreads, max(a) AS no_information_rate
    FROM ({_CLASS_OUTCOMES}) GROUP BY model_id, n
)
SELECT model_id, n, n_errors, accuracy,
       accuracy - 1.96 * se AS ci_low, accuracy + 1.96 * se AS ci_high,
       (accuracy - cohen) / nullif(1 - cohen, 0) AS kappa, se / nullif(1 - cohen, 0) AS kappa_se,
       (accuracy - scott) / nullif(1 - scott, 0) AS scott_pi,
       (accuracy - 1 / k) / nullif(1 - 1 / k, 0) AS bennett_s,
       (accuracy - gwet) / nullif(1 - gwet, 0) AS gwet_ac1,
       (accuracy - cohen) / nullif(sqrt(spreads), 0) AS mcc, no_information_rate
FROM sums
"""

INFORMATION_STATISTICS = f"""
WITH cells AS (
    SELECT *, sum(n) OVER (PARTITION BY model_id) AS total,
           sum(n) OVER (PARTITION BY model_id, actual) AS in_row,
           sum(n) OVER (PARTITION BY model_id, predicted) AS in_column,
           max(n) OVER (PARTITION BY model_id, actual) AS row_top,
           max(n) OVER (PARTITION BY model_id, predicted) AS column_top,
           nullif(in_row * in_column / total, 0) AS expected
    FROM ({CONFUSION_CELLS})
),
association AS (
    SELECT model_id, sum((n - expected) ** 2 / expected) AS chi_squared,
           sqrt(chi_squared / nullif(total * (count(DISTINCT actual) - 1), 0)) AS cramer_v,
           (sum(column_top) FILTER (actual = predicted) - max(in_row))
               / nullif(total - max(in_row), 0) AS lambda_a,
           (sum(row_top) FILTER (actual = predicted) - max(in_column))
               / nullif(total - max(in_column), 0) AS lambda_b
    FROM cells GROUP BY model_id, total
),
entropies AS (
    SELECT model_id, entropy(actual) AS actual_entropy, entropy(predicted) AS predicted_entropy,
           entropy([actual, predicted]::VARCHAR) AS joint_entropy,
           actual_entropy + predicted_entropy - joint_entropy AS mutual_information,
           mutual_information / nullif(actual_entropy, 0) AS rci
    FROM ({_COMPLETE_PREDICTIONS}) GROUP BY model_id
),
divergences AS (
    SELECT model_id,
           CASE WHEN min(p) > 0 THEN -sum(a * log2(nullif(p, 0))) END AS cross_entropy,
           CASE WHEN min(p) > 0 THEN sum(a * log2(a / nullif(p, 0))) END AS kl_divergence
    FROM ({_CLASS_OUTCOMES}) WHERE a > 0 GROUP BY model_id
)
FROM association JOIN entropies USING (model_id) JOIN divergences USING (model_id)
"""

_SCORE_PAIRS = """
SELECT model_id, predicted, class_name, score, class_name = actual AS hit,
       count(DISTINCT class_name) OVER (PARTITION BY model_id) AS k,
       class_name = max(class_name) OVER (PARTITION BY model_id) AS is_greatest
FROM (SELECT *, unnest(scores, recursive := true) FROM (SELECT DISTINCT * FROM scored_samples))
WHERE actual IS NOT NULL AND score IS NOT NULL
"""

# ROC points per model and class. Requires a preceding ``chosen`` CTE of score pairs.
_ROC_CURVE_CTES = """
steps AS (
    SELECT model_id, class_name, score, count(*) FILTER (hit) AS pos, count(*) - pos AS neg
    FROM chosen GROUP BY model_id, class_name, score
),
corners AS (
    SELECT model_id, class_name,
           sum(neg) OVER down / sum(neg) OVER curve AS fpr,
           sum(pos) OVER down / sum(pos) OVER curve AS tpr
    FROM steps
    WINDOW curve AS (PARTITION BY model_id, class_name),
           down AS (PARTITION BY model_id, class_name ORDER BY score DESC)
    QUALIFY sum(pos) OVER curve > 0 AND sum(neg) OVER curve > 0
        AND (row_number() OVER down = 1 OR lead([pos, neg]) OVER down IS DISTINCT FROM [pos, neg])
),
points AS (
    SELECT *, row_number() OVER along - 1 AS point_no,
           (fpr - lag(fpr) OVER along) * (tpr + lag(tpr) OVER along) / 2 AS area
    FROM (FROM corners UNION SELECT model_id, class_name, 0, 0 FROM corners)
    WINDOW along AS (PARTITION BY model_id, class_name ORDER BY fpr, tpr)
)
SELECT model_id, class_name, point_no, fpr, tpr,
       sum(area) OVER (PARTITION BY model_id, class_name) AS auc
FROM points
"""

CLASS_CURVES = f"WITH chosen AS (FROM ({_SCORE_PAIRS}) WHERE k <> 2 OR is_greatest), {_ROC_CURVE_CTES}"

MICRO_CURVES = f"""
SELECT * EXCLUDE (class_name) FROM (
    WITH chosen AS (SELECT * REPLACE ('' AS class_name) FROM ({_SCORE_PAIRS}) WHERE k > 2),
    {_ROC_CURVE_CTES}
)
"""

MACRO_CURVES = f"""
WITH segments AS MATERIALIZED (
    SELECT model_id, class_name, fpr AS x, tpr AS y,
           lead(fpr) OVER along AS next_x, lead(tpr) OVER along AS next_y
    FROM ({CLASS_CURVES}) WHERE model_id IN (SELECT model_id FROM ({_SCORE_PAIRS}) WHERE k > 2)
    WINDOW along AS (PARTITION BY model_id, class_name ORDER BY point_no)
),
heights AS (
    SELECT model_id, class_name, fpr,
           max(CASE WHEN x = fpr THEN y ELSE y + (next_y - y) * (fpr - x) / (next_x - x) END)
               AS height
    FROM (SELECT DISTINCT model_id, x AS fpr FROM segments) JOIN segments USING (model_id)
    WHERE x = fpr OR (x < fpr AND fpr < next_x) GROUP BY ALL
),
points AS (
    SELECT *, row_number() OVER along - 1 AS point_no,
           (fpr - lag(fpr) OVER along) * (tpr + lag(tpr) OVER along) / 2 AS area
    FROM (SELECT model_id, fpr, avg(height) AS tpr FROM heights GROUP BY ALL)
    WINDOW along AS (PARTITION BY model_id ORDER BY fpr)
)
SELECT model_id, point_no, fpr, tpr, sum(area) OVER (PARTITION BY model_id) AS auc FROM points
"""

# ROC AUC (rank-sum formula) and average precision. Requires a preceding ``chosen`` CTE.
_RANKING_CTES = """
ranked AS (
    SELECT model_id, hit,
           (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
           avg(hit::INT) OVER (PARTITION BY model_id ORDER BY score DESC) AS precision_here
    FROM chosen WINDOW up AS (PARTITION BY model_id ORDER BY score)
),
areas AS (
    SELECT model_id,
           (avg(mid_rank) FILTER (hit) - (count_if(hit) + 1) / 2) / count_if(NOT hit) AS auc,
           avg(precision_here) FILTER (hit) AS average_precision
    FROM ranked GROUP BY model_id HAVING count(DISTINCT hit) = 2
)
"""

SCORE_METRICS = f"""
WITH pairs AS MATERIALIZED ({_SCORE_PAIRS}), chosen AS (FROM pairs WHERE k = 2 AND is_greatest),
{_RANKING_CTES},
losses AS (
    SELECT model_id, CASE WHEN bool_and(score BETWEEN 0 AND 1)
                          THEN avg(ln(greatest(score, 1e-15))) FILTER (hit) END AS neg_log_loss
    FROM pairs GROUP BY model_id
)
SELECT model_id, auc AS roc_auc, average_precision, neg_log_loss
FROM losses LEFT JOIN areas USING (model_id)
"""

MODEL_SUMMARIES = f"""
WITH models AS (
    SELECT model_id, n AS n_samples, count(*)::INT AS n_classes, sum(tp) / n AS accuracy,
           avg(2 * tp / (2 * tp + fp + fn)) AS macro_f1, max(class_name) AS greatest_class
    FROM ({_CLASS_OUTCOMES}) GROUP BY model_id, n
),
chosen AS (
    FROM ({_SCORE_PAIRS}) JOIN models USING (model_id)
    WHERE predicted IS NOT NULL AND (n_classes <> 2 OR class_name = greatest_class)
),
{_RANKING_CTES}
SELECT model_id, n_samples, n_classes, accuracy, macro_f1, auc
FROM models LEFT JOIN areas USING (model_id)
"""

CANDIDATE_SUMMARIES = """
WITH means AS MATERIALIZED (
    SELECT search_id, candidate_no, scaler, classifier, params, count(test_score)::INT AS n_folds,
           avg(test_score) AS mean_test_score, stddev_pop(test_score) AS std_test_score,
           avg(train_score) AS mean_train_score, stddev_pop(train_score) AS std_train_score,
           avg(fit_seconds) AS mean_fit_seconds
    FROM (SELECT DISTINCT * FROM fold_scores) GROUP BY ALL
),
ranked AS (
    SELECT *, CASE WHEN n_folds = 5 THEN (
        SELECT 1 + count(*) FROM means other
        WHERE other.search_id = own.search_id AND other.n_folds = 5
          AND other.mean_test_score > own.mean_test_score + 1e-9
    ) END::INT AS test_rank
    FROM means own
)
SELECT *, test_rank IS NOT NULL
          AND row_number() OVER (PARTITION BY search_id ORDER BY test_rank, candidate_no) = 1
          AS is_best
FROM ranked
"""

TOP_CANDIDATES = f"""
SELECT search_id, candidate_no, scaler || '_' || classifier AS candidate_label, test_rank,
       mean_train_score, mean_test_score, std_test_score, mean_fit_seconds
FROM ({CANDIDATE_SUMMARIES})
WHERE test_rank <= 10
  AND search_id IN (SELECT search_id FROM fold_scores WHERE search_mode = 'default')
"""
