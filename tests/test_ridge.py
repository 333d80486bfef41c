"""Tests for the ridge solver with observations and terms distributed across many blocks and slices."""

import numpy as np
import pytest

from playframe.operators import ridge
from playframe.session import session_settings
from tests.support import create_df, collect_sorted_rows


def test_observations_are_colocated_to_reduce_shuffle_per_iteration(spark, monkeypatch):
    shuffle_sizes = []
    original_descend = ridge._descend

    def descend_spy(state, matrix, *args):
        shuffle_sizes.extend(
            size
            for (size,) in collect_sorted_rows(
                matrix.slices.selectExpr("size(flatten(routes.positions))")
            )
        )
        return original_descend(state, matrix, *args)

    monkeypatch.setattr(ridge, "_descend", descend_spy)
    monkeypatch.setattr(ridge, "_USES_PER_SLICE", 64)
    monkeypatch.setattr(ridge, "_N_HEAVY", 20)
    rng = np.random.default_rng(0)
    team_mask = np.arange(2000)[:, None] % 40 == np.arange(200) // 5
    design = team_mask & (rng.random((2000, 200)) < 0.7)
    targets = rng.normal(size=2000)
    expected = np.linalg.solve(
        design.T @ design.astype(float) + 1000 * np.eye(200), design.T @ targets
    )
    rows = [
        ([f"{term:03}" for term in np.flatnonzero(terms)], 1, target)
        for terms, target in zip(design, targets)
    ]
    observations_df = create_df(
        spark, "terms array<string>, weight long, target double", rows
    ).repartition(8)

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        effects_df = ridge.fit_effects(observations_df, 1000.0)
    assert [
        effect for _, effect in collect_sorted_rows(effects_df, "term", "effect")
    ] == pytest.approx(expected, abs=1e-9)
    assert len(shuffle_sizes) == 5 and 200 < sum(shuffle_sizes) < 256


def test_heavily_weighted_cooccurring_terms_converge_in_few_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr(ridge, "_MAX_STEPS", 10)
    rng = np.random.default_rng(0)
    design, targets = rng.random((600, 60)) < 0.2, rng.normal(size=600)
    design, weights = np.hstack([design, np.eye(600)[:, 40:]]), np.where(
        np.arange(600) < 40, 10**6, 1
    )
    weighted_transpose = design.T * weights
    expected = np.linalg.solve(
        weighted_transpose @ design + 1000 * np.eye(620), weighted_transpose @ targets
    )
    term_names = [[f"{term:03}" for term in np.flatnonzero(terms)] for terms in design]
    observations_df = create_df(
        spark,
        "terms array<string>, weight long, target double",
        list(zip(term_names, weights, targets)),
    )
    effects_df = ridge.fit_effects(observations_df, 1000.0)
    assert [
        effect for _, effect in collect_sorted_rows(effects_df, "term", "effect")
    ] == pytest.approx(expected, abs=1e-7)
