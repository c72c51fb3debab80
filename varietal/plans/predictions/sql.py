"""DuckDB SQL equivalents of the prediction metrics, using views named after the input tables."""

_SCORED_CTE = """
WITH usable AS (
    SELECT DISTINCT * REPLACE (logits::DOUBLE[] AS logits) FROM prediction_log
    WHERE label BETWEEN 0 AND 9 AND len(logits) = 10
          AND len([x FOR x IN logits IF isfinite(x)]) = 10),
graded AS (
    SELECT *, list_position(logits, list_max(logits)) - 1 AS predicted_label,
           ln(list_sum([exp(x - list_max(logits)) FOR x IN logits]))
               + (list_max(logits) - logits[label + 1]) AS loss
    FROM usable)
"""

ACCURACY_CURVE = f"""{_SCORED_CTE}
SELECT run_id, epoch_no, split_name, count(*) AS image_count,
       avg((predicted_label = label)::INT) AS accuracy, avg(loss) AS mean_loss
FROM graded GROUP BY ALL
"""

BATCH_LOSSES = f"""{_SCORED_CTE}
SELECT run_id, epoch_no, batch_no,
       row_number() OVER (PARTITION BY run_id ORDER BY epoch_no, batch_no) AS step_no,
       count(*) AS image_count, avg(loss) AS mean_loss
FROM graded WHERE split_name = 'train' GROUP BY run_id, epoch_no, batch_no
"""

FINAL_CONFUSION = f"""{_SCORED_CTE},
tested AS (SELECT * FROM graded WHERE split_name = 'test'),
cells AS (
    SELECT run_id, epoch_no, (cell // 10)::INT AS label, (cell % 10)::INT AS predicted_label
    FROM (SELECT run_id, max(epoch_no) AS epoch_no, unnest(range(100)) AS cell
          FROM tested GROUP BY run_id))
SELECT run_id, epoch_no, label, predicted_label, count(image_id) AS cell_count,
       count(image_id) / nullif(sum(count(image_id)) OVER (PARTITION BY run_id, label), 0)
           AS cell_share
FROM cells LEFT JOIN tested USING (run_id, epoch_no, label, predicted_label)
GROUP BY run_id, epoch_no, label, predicted_label
"""
