"""Wave weights against a plain loop, and storage that stays bounded over many runs."""

from __future__ import annotations

import os
import uuid
from collections import defaultdict

import pytest

from surveylake import entrypoints as ep


def _plain_weights(rows: list[dict], survey: list[dict]) -> list[float]:
    """Fifty rounds over every single respondent's weight."""
    weights, traits = [1.0] * len(rows), ("gender", "seniority", "region")
    for _ in range(50):
        for trait in traits:
            present = {row[trait] for row in rows}
            totals, now = defaultdict(float), defaultdict(float)
            for row in survey:
                if row[trait] in present:
                    totals[row[trait]] += 1
            for row, weight in zip(rows, weights, strict=True):
                now[row[trait]] += weight
            scale = len(rows) / sum(totals.values())
            weights = [weight * totals[row[trait]] * scale / now[row[trait]] for row, weight in zip(rows, weights, strict=True)]
    return weights


def test_weights_equal_a_plain_loop_over_respondents(spark, sf0001):
    found = [row.asDict() for row in ep.wave_weights(spark, sf0001).collect()]
    people = [row for row in found for _ in range(row["n"])]
    waves = sorted({row["wave_id"] for row in found})
    for wave in [*waves[:2], waves[-1]]:
        own = [row for row in people if row["wave_id"] == wave]
        plain = _plain_weights(own, [row for row in people if row["survey_id"] == own[0]["survey_id"]])
        assert [row["weight"] for row in own] == pytest.approx(plain, rel=1e-9)
        assert sum(row["weight"] for row in own) == pytest.approx(len(own))


def test_replaced_layers_are_removed_but_for_one_version(spark, sf0001):
    layers = {row["layer"]: (row["rows"], row["stored_rows"]) for row in ep.remove_replaced_data(spark, sf0001).collect()}
    assert set(layers) == {"bronze", "catalog", "silver", "gold"}
    assert all(stored == 2 * rows > 0 for rows, stored in layers.values())
