"""Take in delivered waves: from their rows alone, all stored tables and marts are brought up to date.

The waves' bronze and harmonised rows and their answer counts replace earlier ones. Every other wave enters the marts
through its stored counts, so no other submission is read. Deliveries may overlap: those of different waves
touch different parts, and the marts, which they share, are merged again by whoever finds them changed.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from surveylake.operators.mart_counts import count_answers
from surveylake.operators.model import SurveyModel
from surveylake.plans import gold as gd
from surveylake.plans import silver as sv
from surveylake.sources.tables import SurveyInputs
from surveylake.sources.warehouse import Warehouse, until_committed


def deliver_waves(inputs: SurveyInputs, warehouse: Warehouse, waves: list[int]) -> None:
    """Store the ``submissions`` of the given waves and merge their surveys' marts.

    The waves' headers must be those that the stored tables were built with; after a change of headers, other waves'
    answers move too, and ``refresh_wave`` rebuilds the survey. A wave delivered again replaces its earlier rows.
    """
    model = SurveyModel(inputs, cache=True)
    try:
        run = warehouse.new_run()
        landed = sv.land_bronze(model, warehouse, run, waves=waves)
        stored = warehouse.write(sv.silver_frame(model, landed.rows), sv.SILVER, run)
        landed.discard()
        counted = warehouse.write(count_answers(model, gd.silver_view(warehouse, pending={sv.SILVER: stored})), gd.COUNTS, run)
        warehouse.commit(run, {f"{table}/wave_id={wave}": path for wave in waves
                               for table, path in ((sv.BRONZE, landed.path), (sv.SILVER, stored), (gd.COUNTS, counted))})
        surveys = [row["survey_id"] for row in inputs.waves.where(F.col("wave_id").isin(waves)).select("survey_id").distinct().collect()]
    finally:
        model.unpersist()
    until_committed(lambda: gd.build_gold(inputs, warehouse, replace_surveys=surveys, counted=True))
