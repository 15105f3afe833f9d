"""Re-land one wave after its export is delivered again and rebuild only what depends on it.

The wave's bronze table is re-landed, its survey's harmonised table is
rebuilt (the survey's safe keys may change with the wave's headers), and that
survey's rows are replaced in every mart; other surveys' tables are carried over
untouched.  Both run summaries are rewritten.  Refreshes may overlap: one that finds
its basis changed when it commits starts again from what is current then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.plans import gold as gd
from surveylake.plans import silver as sv
from surveylake.sources.tables import SurveyInputs
from surveylake.sources.warehouse import Warehouse, until_committed


def refresh_wave(inputs: SurveyInputs, warehouse: Warehouse, wave_id: int | None = None) -> DataFrame:
    """Refresh wave ``wave_id`` (default: the lowest wave id with submission rows).

    Returns the refreshed survey's harmonised answers in long form.
    """
    if wave_id is None:
        wave_id = inputs.submissions.agg(F.min("wave_id")).first()[0]
    survey_id = inputs.waves.where(F.col("wave_id") == wave_id).select("survey_id").first()[0]
    until_committed(lambda: sv.build_silver(inputs, warehouse, waves=[wave_id], surveys=[survey_id]))
    until_committed(lambda: gd.build_gold(inputs, warehouse, replace_surveys=[survey_id]))
    return sv.silver_long_answers(warehouse, surveys=[survey_id])
