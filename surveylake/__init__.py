"""surveylake: harmonise multi-wave survey exports and compute survey marts on Spark.

The package is a set of plain functions from DataFrame to DataFrame (or Column to
Column).  Inputs are the survey tables (surveys, survey_waves, wave_columns,
submissions, column_aliases, salary_bands); see ``surveylake.sources.tables``.
"""

__version__ = "0.1.0"
