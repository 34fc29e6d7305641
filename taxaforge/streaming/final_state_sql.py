"""DuckDB reference queries used to test the final state of the streaming jobs."""

from taxaforge.plans.classification_sql import SAVED_MODEL_PREDICTIONS
from taxaforge.plans.preparation_sql import CLASS_PREVALENCE

CURRENT_PREDICTIONS = f"""
FROM ({SAVED_MODEL_PREDICTIONS})
JOIN (SELECT sample_id, max(measured_at) AS measured_at FROM matrix_cells GROUP BY sample_id)
    USING (sample_id)
"""

PEAK_PREVALENCE = f"""
SELECT feature_id, sum(n_present)::BIGINT AS n_present, max(prevalence) AS max_prevalence,
       first(label ORDER BY prevalence DESC, label) AS top_label, max(prevalence) > 0.2 AS kept
FROM ({CLASS_PREVALENCE}) GROUP BY feature_id
"""

DAILY_CONFUSION = """
SELECT model_id, make_timestamp(epoch_us(scored_at))::DATE AS scored_on, actual, predicted,
       count(DISTINCT sample_id) AS n
FROM scored_samples WHERE actual IS NOT NULL AND predicted IS NOT NULL
GROUP BY ALL
"""
