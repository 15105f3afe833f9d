"""``SurveyModel``: the crosswalk, key classes, aliases and harmonised schema of all surveys.

The model is a set of lazily built DataFrames that share plans: asking for the
safe keys and then for the silver schema reuses the same crosswalk plan.  With
``cache=True`` (jobs and queries that run many actions) the frames are kept in
memory once built; all of them derive from the header tables and are small next
to the submissions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from surveylake.operators import aliases as al
from surveylake.operators import crosswalk as cw
from surveylake.operators import harmonize as hz
from surveylake.sources.tables import SurveyInputs


class SurveyModel:
    """Metadata-derived DataFrames for the given survey tables."""

    def __init__(self, inputs: SurveyInputs, cache: bool = False):
        """With ``cache`` the metadata frames are kept once built; the ones plans
        refer to many times (crosswalk, positions, wave plans) are checkpointed
        as soon as they are first asked for, so a plan reads them back instead of
        re-deriving keys in every branch."""
        self.inputs = inputs
        self.cache = cache
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame, compute: bool = False) -> DataFrame:
        """Keep a metadata frame: checkpoint the heavily reused ones, cache the rest.

        An eager ``checkpoint()`` (to the shared ``spark.checkpoint.dir``) cuts the
        lineage, so every later plan reads a small stored table instead of
        carrying the whole key derivation, and a lost executor does not force it
        to be recomputed.
        """
        if not self.cache:
            return df
        if compute:
            return df.checkpoint(eager=True)
        self._persisted.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    @property
    def wave_bound(self) -> int:
        """Proven upper bound on rows of any per-wave table (the number of declared waves)."""
        return self.inputs.count_of("waves")

    @cached_property
    def declared(self) -> DataFrame:
        return self._keep(cw.declared_waves(self.inputs.waves))

    @cached_property
    def crosswalk(self) -> DataFrame:
        return self._keep(cw.build_crosswalk(self.inputs), compute=True)

    @cached_property
    def key_stats(self) -> DataFrame:
        return self._keep(cw.key_stats(self.crosswalk, self.declared))

    @cached_property
    def safe(self) -> DataFrame:
        return self._keep(cw.safe_questions(self.crosswalk, self.declared))

    @cached_property
    def resolved(self) -> DataFrame:
        return self._keep(al.resolve_aliases(self.inputs.aliases, self.inputs.columns, self.declared))

    @cached_property
    def alias_problems(self) -> DataFrame:
        return al.alias_validation(self.inputs.aliases, self.inputs.columns, self.declared, self.safe)

    @cached_property
    def schema(self) -> DataFrame:
        return self._keep(al.silver_schema(self.safe, self.inputs.aliases, self.declared))

    @cached_property
    def positions(self) -> DataFrame:
        return self._keep(hz.column_positions(self.crosswalk, self.safe, self.resolved, self.schema,
                                              self.declared), compute=True)

    @cached_property
    def plans(self) -> DataFrame:
        return self._keep(hz.wave_plans(self.positions, self.declared), compute=True)

    def answers(self) -> DataFrame:
        """Harmonised answers in long form over every submission row."""
        return hz.long_answers(self.inputs.submissions, self.plans)

    def view(self, wanted: dict[str, str], surveys: DataFrame | None = None,
             keep: tuple[str, ...] = ()) -> DataFrame:
        """Respondent view with the wanted harmonised columns; optionally only some surveys."""
        positions = hz.wave_position_table(self.positions, self.declared, wanted)
        if surveys is not None:
            positions = positions.join(surveys.select("survey_id"), "survey_id", "left_semi")
        return hz.respondent_view(self.inputs.submissions, positions, wanted, self.wave_bound, keep)

    def unpersist(self) -> None:
        """Drop every cached metadata frame (end of a job)."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()
