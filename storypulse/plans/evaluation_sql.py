"""DuckDB SQL reference implementations of the evaluation queries, used by the tests."""

from storypulse.plans.engagement_sql import KNOWN_TIERS
from storypulse.plans.study_sql import histogram_sql

_TIER_NAMES = "['Low', 'Mid', 'High', 'Viral']"

ATTACH_CLASSIFIER_OUTPUTS = f"""
SELECT post_id, model, fold, note_count, tier,
       if(pred_class BETWEEN 0 AND 3, {_TIER_NAMES}[pred_class + 1], NULL) AS pred_tier,
       class_probs[1] AS prob_low, class_probs[2] AS prob_mid, class_probs[3] AS prob_high,
       class_probs[4] AS prob_viral, coalesce(tier = pred_tier, false) AS correct_cls
FROM classifier_outputs LEFT JOIN (SELECT post_id, note_count, tier FROM post_predictions) USING (post_id)
"""

_CLASSIFIER_PREDICTIONS = f"(SELECT * FROM ({ATTACH_CLASSIFIER_OUTPUTS}) WHERE tier IN {KNOWN_TIERS} AND pred_tier IS NOT NULL)"

_PER_TIER_METRICS = f"""(
SELECT model, fold, scored, count(*) AS posts, avg(correct_cls::INT) AS accuracy,
       count(*) FILTER (tier = scored) AS support, count(*) FILTER (correct_cls AND tier = scored) AS hits,
       coalesce(hits / nullif(count(*) FILTER (pred_tier = scored), 0), 0) AS p,
       coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
FROM (SELECT *, unnest({_TIER_NAMES}) AS scored FROM {_CLASSIFIER_PREDICTIONS}) GROUP BY model, fold, scored)"""

CLASSIFICATION_REPORT = f"""
WITH scores AS (SELECT * FROM {_PER_TIER_METRICS} WHERE fold IS NULL)
SELECT model, scored AS tier, p AS precision, r AS recall, f1, support, accuracy FROM scores
UNION ALL SELECT model, 'macro', avg(p), avg(r), avg(f1), posts, accuracy FROM scores GROUP BY model, posts, accuracy
UNION ALL SELECT model, 'weighted', sum(p * support) / posts, sum(r * support) / posts, sum(f1 * support) / posts,
                 posts, accuracy FROM scores GROUP BY model, posts, accuracy
"""

CONFUSION_MATRIX = f"""
WITH tested AS (SELECT * FROM {_CLASSIFIER_PREDICTIONS} WHERE fold IS NULL),
cells AS (SELECT *, unnest({_TIER_NAMES}) AS pred_tier
          FROM (SELECT model, unnest({_TIER_NAMES}) AS tier FROM (SELECT DISTINCT model FROM tested)))
SELECT model, tier, pred_tier, count(post_id) AS posts,
       count(post_id) / nullif(sum(count(post_id)) OVER (PARTITION BY model, tier), 0) AS share
FROM cells LEFT JOIN tested USING (model, tier, pred_tier) GROUP BY model, tier, pred_tier
"""

FOLD_SCORES = f"""
SELECT *, avg(fold_f1) OVER (PARTITION BY model) AS cv_f1_mean,
       stddev_pop(fold_f1) OVER (PARTITION BY model) AS cv_f1_std
FROM (SELECT model, fold, posts, avg(f1) AS fold_f1 FROM {_PER_TIER_METRICS} WHERE fold IS NOT NULL GROUP BY ALL)
"""

_RESIDUALS = """(
SELECT post_id, model, tier, log_notes, o.pred_log_notes, log_notes - o.pred_log_notes AS residual
FROM regressor_outputs AS o JOIN post_predictions USING (post_id)
WHERE isfinite(log_notes) AND isfinite(o.pred_log_notes))"""

REGRESSION_METRICS = f"""
SELECT model, count(*) AS posts, sqrt(avg(residual ** 2)) AS rmse,
       if(min(log_notes) < max(log_notes), 1 - sum(residual ** 2) / sum((log_notes - mean) ** 2), NULL) AS r2
FROM (SELECT *, avg(log_notes) OVER (PARTITION BY model) AS mean FROM {_RESIDUALS}) GROUP BY model
"""

MODEL_COMPARISON = f"""
WITH metrics AS (
    SELECT * FROM (
        SELECT 'classification' AS task, model, unnest(['cv_f1_mean', 'cv_f1_std']) AS metric,
               unnest([any_value(cv_f1_mean), any_value(cv_f1_std)]) AS value FROM ({FOLD_SCORES}) GROUP BY model
        UNION ALL SELECT 'classification', model, 'test_f1', f1 FROM ({CLASSIFICATION_REPORT}) WHERE tier = 'macro'
        UNION ALL SELECT 'regression', model, unnest(['rmse', 'r2']), unnest([rmse, r2]) FROM ({REGRESSION_METRICS}))
    WHERE value IS NOT NULL),
winners AS (
    SELECT task, first(model ORDER BY value DESC, list_position(['logistic', 'ridge', 'forest', 'boosted'], model)
                                      NULLS LAST, model) AS winner
    FROM metrics WHERE metric IN ('test_f1', 'r2') GROUP BY task)
SELECT task, model, metric, value, model IS NOT DISTINCT FROM winner AS is_best
FROM metrics LEFT JOIN winners USING (task)
"""

REGRESSION_RESIDUALS = f"""
SELECT *, exp(pred_log_notes) - 1 AS pred_note_count_approx,
       min(least(log_notes, pred_log_notes)) OVER (PARTITION BY model) AS axis_low,
       max(greatest(log_notes, pred_log_notes)) OVER (PARTITION BY model) AS axis_high
FROM {_RESIDUALS}
"""

RESIDUAL_HISTOGRAM = f"""
SELECT grp AS model, * EXCLUDE (grp) FROM {histogram_sql(f"(SELECT model AS grp, residual AS x FROM {_RESIDUALS})")}
"""

RESIDUAL_DENSITY = f"""
WITH curves AS (
    SELECT model, tier, min(residual) AS lowest, max(residual) - lowest AS span,
           stddev_samp(residual) * count(*) ** -0.2 AS bandwidth, unnest(range(1000))::INT AS grid_no
    FROM {_RESIDUALS} WHERE tier IN {KNOWN_TIERS} GROUP BY model, tier HAVING span > 0),
points AS (SELECT *, lowest - span / 2 + grid_no * 2 * span / 999 AS x FROM curves)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (SELECT model, tier, grid_no, x, bandwidth,
             avg(exp(-(((x - residual) / bandwidth) ** 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
      FROM points JOIN {_RESIDUALS} USING (model, tier) GROUP BY ALL)
"""

PROBABILITY_QUALITY = f"""
WITH cases AS (
    SELECT model, unnest({_TIER_NAMES}) AS scored, unnest(class_probs) AS p, (tier = scored)::INT AS y
    FROM classifier_outputs JOIN post_predictions USING (post_id)
    WHERE tier IN {KNOWN_TIERS} AND len(class_probs) = 4 AND len([q FOR q IN class_probs IF q BETWEEN 0 AND 1]) = 4),
ranked AS (
    SELECT *, rank() OVER rising + (count(*) OVER (PARTITION BY model, scored, p) - 1) / 2 AS midrank,
           avg(y) OVER (PARTITION BY model, scored ORDER BY p DESC) AS share_above,
           abs(avg(p - y) OVER (PARTITION BY model, scored, least(floor(30 * p), 29))) AS bin_error
    FROM cases WINDOW rising AS (PARTITION BY model, scored ORDER BY p))
SELECT model, scored AS tier, count(*) AS posts, sum(y)::BIGINT AS positives, avg(p) AS mean_probability,
       avg((p - y) ** 2) AS brier,
       (sum(y * midrank) - positives * (positives + 1) / 2) / nullif(positives * (posts - positives), 0) AS auc,
       avg(share_above) FILTER (y = 1) AS average_precision, avg(bin_error) AS calibration_error
FROM ranked GROUP BY model, scored
"""
