"""The survey input tables.

``SurveyInputs`` bundles the six tables every job reads.  Only the columns a job
needs are selected downstream, so Parquet scans stay pruned; filters on
``wave_id`` and ``survey_id`` reach the scan as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("surveys", "survey_waves", "wave_columns", "submissions",
               "column_aliases", "salary_bands")


@dataclass
class SurveyInputs:
    """The survey tables as DataFrames, plus cached sizes of the small ones."""

    surveys: DataFrame
    waves: DataFrame
    columns: DataFrame
    submissions: DataFrame
    aliases: DataFrame
    bands: DataFrame
    _counts: dict = field(default_factory=dict, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.waves.sparkSession

    def count_of(self, name: str) -> int:
        """Row count of a metadata table, computed once (used to bound broadcasts)."""
        if name not in self._counts:
            self._counts[name] = getattr(self, name).count()
        return self._counts[name]

    def replace(self, **tables: DataFrame) -> "SurveyInputs":
        """A copy with some tables swapped (for example a filtered submissions table)."""
        current = {k: getattr(self, k) for k in
                   ("surveys", "waves", "columns", "submissions", "aliases", "bands")}
        current.update(tables)
        return SurveyInputs(**current, _counts={k: v for k, v in self._counts.items() if k not in tables})


def load_inputs(spark: SparkSession, root: str) -> SurveyInputs:
    """Read the six survey tables stored as ``<root>/<name>.parquet``."""

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

    return SurveyInputs(
        surveys=read("surveys"),
        waves=read("survey_waves"),
        columns=read("wave_columns"),
        submissions=read("submissions"),
        aliases=read("column_aliases"),
        bands=read("salary_bands"),
    )


def metadata_fingerprint(inputs: SurveyInputs) -> frozenset:
    """Path, size and time of the files behind the header, alias and band tables: if equal, so is the metadata."""
    files = None
    for name in ("surveys", "waves", "columns", "aliases", "bands"):
        own = getattr(inputs, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = own if files is None else files.union(own)
    return frozenset(tuple(row) for row in files.distinct().collect()) | set(inputs.columns.inputFiles())
