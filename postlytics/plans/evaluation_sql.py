"""DuckDB SQL equivalents of the queries in ``plans.evaluation``."""

from postlytics.plans.shared_sql import CLASS_LIST

_SCORED = f"""predicted AS (
    SELECT *, logits::DOUBLE[] AS z,
        (coalesce(list_position({CLASS_LIST}, true_label), 0) - 1)::INT AS true_label_id,
        CASE WHEN len(z) = 3 AND isfinite(z[1]) AND isfinite(z[2]) AND isfinite(z[3])
            THEN (list_position(z, list_max(z)) - 1)::INT END AS predicted_label_id,
        {CLASS_LIST}[predicted_label_id + 1] AS predicted_label
    FROM model_scores),
usable AS (
    SELECT *, list_max(z) AS top, top - z[true_label_id + 1] AS margin,
        margin + ln(exp(z[1] - top) + exp(z[2] - top) + exp(z[3] - top)) AS loss
    FROM predicted WHERE true_label_id >= 0 AND predicted_label_id IS NOT NULL)"""


def _per_class_ctes(phase: str, group_keys: str) -> str:
    return f"""{_SCORED},
per_class AS (
    SELECT {group_keys}, label, count(*) FILTER (true_label = label) AS support,
        count(*) FILTER (predicted_label = label) AS guesses,
        count(*) FILTER (true_label = label AND predicted_label = label) AS hits,
        coalesce(hits / nullif(guesses, 0), 0) AS "precision",
        coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * hits / nullif(guesses + support, 0), 0) AS f1
    FROM (SELECT *, unnest({CLASS_LIST}) AS label FROM usable WHERE phase = '{phase}')
    GROUP BY {group_keys}, label)"""


PREDICT_LABELS = f"""
WITH {_SCORED}
SELECT run_name, id_str, true_label_id, predicted_label_id, true_label, predicted_label
FROM predicted WHERE phase = 'test'
"""

CROSS_ENTROPY = f"""
WITH {_SCORED}
SELECT run_name, coalesce(usable.true_label, 'all') AS true_label, count(*) AS n, avg(loss) AS loss
FROM usable WHERE phase = 'test' GROUP BY GROUPING SETS ((run_name, usable.true_label), (run_name))
"""

EPOCH_METRICS = f"""
WITH {_per_class_ctes("validation", "run_name, epoch")},
losses AS (
    SELECT run_name, epoch, count(*) AS n, avg(loss) AS loss
    FROM usable WHERE phase = 'validation' GROUP BY ALL),
rates AS (
    SELECT run_name, epoch, sum(hits) / sum(support) AS accuracy, weighted_avg(f1, support) AS f1
    FROM per_class GROUP BY ALL)
SELECT run_name, epoch, coalesce(n, 0) AS n, coalesce(loss, 'inf'::DOUBLE) AS evaluation_loss,
    coalesce(accuracy, 0) AS evaluation_accuracy, coalesce(f1, 0) AS evaluation_f1
FROM (SELECT DISTINCT run_name, epoch FROM model_scores WHERE phase = 'validation')
LEFT JOIN losses USING (run_name, epoch) LEFT JOIN rates USING (run_name, epoch)
"""

CONFUSION_MATRIX = f"""
WITH {_SCORED}
SELECT run_name, {CLASS_LIST}[cell // 3 + 1] AS true_label,
    {CLASS_LIST}[cell % 3 + 1] AS predicted_label,
    count(*) FILTER (3 * true_label_id + predicted_label_id = cell) AS n
FROM (SELECT *, unnest(range(9)) AS cell FROM usable WHERE phase = 'test') GROUP BY run_name, cell
"""

CLASSIFICATION_REPORT = f"""
WITH {_per_class_ctes("test", "run_name")}
SELECT run_name, label, "precision", recall, f1, support FROM per_class
UNION ALL
SELECT run_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM per_class GROUP BY run_name
UNION ALL
SELECT run_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM per_class GROUP BY run_name
UNION ALL
SELECT run_name, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM per_class GROUP BY run_name
"""

_SUMMARY = """sum(hits) / sum(support) AS accuracy, weighted_avg(f1, support) AS f1_weighted,
    weighted_avg("precision", support) AS precision_weighted,
    weighted_avg(recall, support) AS recall_weighted, avg(f1) AS f1_macro,
    avg("precision") AS precision_macro, avg(recall) AS recall_macro"""

SUMMARY_METRICS = f"""
WITH {_per_class_ctes("test", "run_name")}
SELECT run_name, {_SUMMARY} FROM per_class GROUP BY ALL
"""

SAVED_VALIDATION_METRICS = f"""
WITH {_per_class_ctes("validation", "run_name, epoch")}
SELECT run_name, epoch, {_SUMMARY} FROM per_class GROUP BY ALL
"""

SAVED_VALIDATION_PREDICTIONS = f"""
WITH {_SCORED}
SELECT run_name, epoch, true_label_id, predicted_label_id, true_label, predicted_label
FROM usable WHERE phase = 'validation'
"""

MOST_CONFIDENT_ERRORS = f"""
WITH {_SCORED},
errors AS (
    SELECT * FROM usable WHERE phase = 'test' AND id_str IS NOT NULL AND margin > 0
    QUALIFY row_number() OVER (PARTITION BY run_name, id_str ORDER BY margin DESC, true_label) = 1)
SELECT run_name,
    row_number() OVER (PARTITION BY run_name ORDER BY margin DESC, id_str)::INT AS rank,
    id_str, true_label, margin,
    (SELECT min(cleaned_text) FROM labeled_posts WHERE id_str = errors.id_str) AS cleaned_text
FROM errors QUALIFY rank <= 100
"""

SELECT_CHECKPOINTS = """
SELECT trial_id,
    row_number() OVER (PARTITION BY trial_id ORDER BY evaluation_loss, step)::INT AS rank,
    step, epoch, checkpoint_dir_name, evaluation_loss
FROM (SELECT DISTINCT * FROM training_log)
WHERE checkpoint_dir_name IS NOT NULL AND NOT isnan(evaluation_loss) QUALIFY rank <= 2
"""

HISTORY_LONG = """
WITH points AS (
    SELECT trial_id, step, epoch, unnest(['train_loss', 'eval_loss', 'eval_accuracy']) AS metric,
        unnest([train_loss, evaluation_loss, evaluation_accuracy]) AS value
    FROM (SELECT DISTINCT * FROM training_log)),
axes AS (
    SELECT *, if(count(epoch) OVER (PARTITION BY trial_id) > 0, 'epoch', 'step') AS axis
    FROM points WHERE NOT isnan(value))
SELECT trial_id, step, metric, axis, if(axis = 'epoch', epoch, step) AS x, value
FROM axes WHERE x IS NOT NULL
"""

HISTORY_SUMMARY = """
WITH points AS (
    SELECT *, row_number() OVER (PARTITION BY trial_id, metric ORDER BY step DESC) AS age
    FROM (UNPIVOT (SELECT DISTINCT * FROM training_log)
        ON train_loss, evaluation_loss, evaluation_accuracy, evaluation_f1, epoch_duration_s
        INTO NAME metric VALUE value)
    WHERE isfinite(value))
SELECT trial_id, metric, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, max(value) FILTER (age = 1) AS last_value,
    avg(value) FILTER (age <= 5) AS mean_last_5, avg(value) FILTER (age <= 10) AS mean_last_10
FROM points GROUP BY trial_id, metric
"""

OVERFITTING_REPORT = """
WITH reports AS (
    SELECT *, first(step) OVER (PARTITION BY trial_id ORDER BY evaluation_loss, step) AS best_step
    FROM (SELECT DISTINCT * FROM training_log)
    WHERE isfinite(train_loss) AND isfinite(evaluation_loss))
SELECT trial_id, best_step, min(evaluation_loss) AS best_loss, max(step) AS last_step,
    arg_max(evaluation_loss, step) AS last_loss,
    count(*) FILTER (step > best_step) AS reports_after_best,
    coalesce(sum(epoch_duration_s) FILTER (step > best_step AND isfinite(epoch_duration_s)), 0)
        AS seconds_after_best,
    last_loss > best_loss
        AND arg_max(train_loss, step) < max(train_loss) FILTER (step = best_step) AS overfit
FROM reports GROUP BY trial_id, best_step
"""
