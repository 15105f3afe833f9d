"""Crosswalk review: store the crosswalk and the alias gap audit, and count what they show.

The review never changes the column mapping; it stores evidence for a person
deciding whether a drifted question needs a manual alias.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from surveylake.operators import crosswalk as cw
from surveylake.operators.model import SurveyModel
from surveylake.sources.warehouse import Warehouse

CROSSWALK = "crosswalk"
GAP_AUDIT = "alias_gap_audit"


def crosswalk_review(model: SurveyModel, warehouse: Warehouse) -> DataFrame:
    """Store crosswalk and gap audit, then return per-survey counts computed from the stored tables."""
    run = warehouse.new_run()
    audit = cw.alias_gap_audit(model.crosswalk, model.declared)
    written = {CROSSWALK: warehouse.write(model.crosswalk, CROSSWALK, run),
               GAP_AUDIT: warehouse.write(audit, GAP_AUDIT, run)}
    warehouse.commit(run, written)
    stored = warehouse.read(CROSSWALK)
    return cw.crosswalk_counts(model.inputs.surveys, stored, model.declared, warehouse.read(GAP_AUDIT))
