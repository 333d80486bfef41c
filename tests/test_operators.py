"""Test the generic operators against hand-computed results and brute-force reference implementations."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playframe.errors import DataQualityError, SchemaError
from playframe.operators import columns, groups, joins, windows
from playframe.operators.components import with_connected_components
from playframe.operators.kmeans import fit_kmeans
from playframe.operators.markov import solve_state_values
from playframe.operators.neighbours import nearest_neighbours
from playframe.operators.ordering import number_rows
from playframe.operators.ridge import fit_effects
from tests.support import create_df, collect_sorted_rows


def test_conform_to_schema_reorders_casts_and_rejects_missing_columns(spark):
    df = create_df(spark, "B string, extra int, a int", [("x", 0, 1)])
    conformed_df = columns.conform_to_schema(
        df, StructType().add("a", "long").add("b", "string")
    )
    assert conformed_df.dtypes == [("a", "bigint"), ("b", "string")]
    with pytest.raises(SchemaError, match="c"):
        columns.conform_to_schema(df, StructType().add("c", "long"))


def test_null_safe_join_key_matching_is_configurable(spark):
    left_df = create_df(spark, "key int", [(1,), (None,)])
    right_df = create_df(
        spark, "key int, value string", [(1, "a"), (1, "b"), (None, "c")]
    )
    assert collect_sorted_rows(joins.lookup_join(left_df, right_df, ["key"])) == [
        (None, None),
        (1, "a"),
        (1, "b"),
    ]
    assert collect_sorted_rows(
        joins.lookup_join(left_df, right_df, ["key"], nulls_match=True)
    ) == [(None, "c"), (1, "a"), (1, "b")]
    assert collect_sorted_rows(joins.semi_join(left_df, right_df, ["key"])) == [
        (None,),
        (1,),
    ]
    assert collect_sorted_rows(
        joins.anti_join(left_df, right_df, ["key"], nulls_match=False)
    ) == [(None,)]


def test_upsert_groups_replaces_entire_groups_and_is_idempotent(spark):
    existing_df = create_df(
        spark, "key int, value string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    updates_df = create_df(
        spark, "key int, value string", [(1, "e"), (None, "f"), (None, "f")]
    )
    upserted_df = joins.upsert_groups(existing_df, updates_df, ["key"])
    assert collect_sorted_rows(upserted_df) == [
        (None, "f"),
        (None, "f"),
        (1, "e"),
        (2, "c"),
    ]
    assert collect_sorted_rows(
        joins.upsert_groups(upserted_df, updates_df, ["key"])
    ) == collect_sorted_rows(upserted_df)


def test_patch_nulls_fills_only_null_values(spark):
    df = create_df(
        spark, "key int, value int", [(1, 0), (2, None), (3, None), (None, None)]
    )
    patches_df = create_df(
        spark,
        "key int, value int",
        [(1, 9), (2, 9), (2, 9), (3, 8), (3, 9), (4, 9), (None, 9)],
    )
    expected = [(None, None, False), (1, 0, False), (2, 9, True), (3, None, False)]
    assert (
        collect_sorted_rows(joins.patch_nulls(df, patches_df, ["key"], "value"))
        == expected
    )
    assert collect_sorted_rows(
        joins.find_invalid_patches(df, patches_df, ["key"], "value")
    ) == [(3, True, False), (4, False, True)]
    for key in (3, 4):
        with pytest.raises(DataQualityError):
            joins.patch_nulls(
                df, patches_df.filter(f"key = {key}"), ["key"], "value", strict=True
            )


def test_group_mode_fills_nulls_and_breaks_ties_by_lowest_value(spark):
    rows = [
        (1, "B"),
        (1, "B"),
        (1, "A"),
        (1, None),
        (2, None),
        (None, "b"),
        (None, "a"),
        (None, None),
    ]
    filled_df = groups.fill_with_group_mode(
        create_df(spark, "key int, value string", rows), ["key"], "value", "filled"
    )
    assert collect_sorted_rows(filled_df.filter("filled OR value IS NULL")) == [
        (None, "a", True),
        (1, "B", True),
        (2, None, False),
    ]


def test_repeat_rows_across_batches(spark):
    counts = [(1, 1), (2, 65_536), (3, 140_000)]
    repeated_df = groups.repeat_rows(create_df(spark, "key int, n long", counts), "n")
    assert collect_sorted_rows(repeated_df.groupBy("key").count()) == counts


@pytest.fixture(scope="module")
def sequence(spark):
    rng = random.Random(0)
    rows = [
        (key, position, rng.choice([None, -2, 1, 5]), rng.choice("aaab"))
        for key in "xy"
        for position in range(-30, 30)
    ]
    return create_df(spark, "key string, place int, value int, label string", rows)


@pytest.mark.parametrize("block", ["place", "floor(place / 7)", "0"])
@pytest.mark.parametrize("descending", [False, True])
def test_block_windows_match_native_windows(sequence, block, descending):
    window = windows.BlockWindow(["key"], ["place"], block, descending)
    result_df = windows.accumulate(
        sequence,
        window,
        total=("sum", "value"),
        top=("max", "value"),
        low=("min", "value"),
    )
    result_df = windows.with_previous_row(
        result_df, window, ["place", "value"], "before"
    )

    over_prefix = (
        f"OVER (PARTITION BY key ORDER BY place {'DESC' if descending else ''}"
    )
    over_preceding = f"{over_prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    native_exprs = [
        f"coalesce(sum(value) {over_preceding}, 0)",
        f"max(value) {over_preceding}",
        f"min(value) {over_preceding}",
    ]
    assert collect_sorted_rows(
        result_df.select("key", "place", "total", "top", "low", "before.value")
    ) == collect_sorted_rows(
        sequence.selectExpr("key", "place", *native_exprs, f"lag(value) {over_prefix})")
    )


@pytest.mark.parametrize("block", ["place", "floor(place / 7)", "0"])
def test_runs_continue_across_blocks(sequence, block):
    expected = [
        (key, position, run_number)
        for key, rows in groupby(collect_sorted_rows(sequence), lambda row: row[0])
        for run_number, (_, run) in enumerate(groupby(rows, lambda row: row[3]), 1)
        for _, position, *_ in run
    ]
    numbered_df = windows.number_runs(
        sequence, windows.BlockWindow(["key"], ["place"], block), "label", "run"
    )
    assert collect_sorted_rows(numbered_df, "key", "place", "run") == expected


def test_moving_averages_and_lag_lead_span_block_boundaries(spark):
    df = windows.with_moving_averages(
        spark.range(65_000, 66_000).selectExpr("0 AS key", "id"),
        ["key"],
        "id",
        200,
        mean="id",
    )
    df = windows.with_lag_lead(df, ["key"], "id", earlier=("id", -1), later=("id", 1))
    expected = [
        (
            n,
            (max(n - 199, 65_000) + n) / 2,
            n - 1 if n > 65_000 else None,
            n + 1 if n < 65_999 else None,
        )
        for n in range(65_000, 66_000)
    ]
    assert collect_sorted_rows(df, "id", "mean", "earlier", "later") == expected


def test_number_rows_splits_ties_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [5] * 500 + [None] * 50 + list(range(300))
    partitioned_df = create_df(
        spark, "value int", [(value,) for value in values]
    ).repartition(8)
    numbered_df = number_rows(partitioned_df, [F.desc_nulls_last("value")])
    sorted_values = sorted(values, key=lambda value: (value is None, -(value or 0)))
    assert collect_sorted_rows(numbered_df) == list(enumerate(sorted_values, 1))
    assert (
        numbered_df.filter("value = 5").select(F.input_file_name()).distinct().count()
        > 1
    )


def test_connected_components_handle_long_chains(spark):
    chain = [(member, link) for member in range(200) for link in (member, member + 1)]
    star = [(member, -1) for member in range(1000, 1100)]
    memberships_df = create_df(
        spark, "member int, link int", [*chain, *star, *star, (5000, -2)]
    )
    components_df = with_connected_components(memberships_df, "member", ["link"])
    summary_df = (
        components_df.groupBy("group")
        .agg(F.min("member"), F.max("member"))
        .drop("group")
    )
    assert collect_sorted_rows(summary_df) == [(0, 199), (1000, 1099), (5000, 5000)]


def test_solve_state_values_handles_self_loop(spark):
    transitions = [("a", 0, "b"), ("a", 3, None), ("b", 0, "b"), *[("b", 7, None)] * 99]
    state_values_df = solve_state_values(
        create_df(spark, "state string, reward int, next_state string", transitions)
    )
    assert collect_sorted_rows(state_values_df) == [
        ("a", 2, pytest.approx(5)),
        ("b", 100, pytest.approx(7)),
    ]


def test_ridge_effects_solve_the_normal_equations(spark):
    rng, names = random.Random(0), list("abcde")
    rows = [
        (rng.sample(names, rng.randint(0, 3)), rng.randint(1, 4), rng.gauss(0, 1))
        for _ in range(40)
    ]
    design = np.array(
        [[name in terms for name in names] for terms, _, _ in rows], dtype=float
    )
    weighted_transpose = design.T * [weight for _, weight, _ in rows]
    expected = np.linalg.solve(
        weighted_transpose @ design + 2 * np.eye(5),
        weighted_transpose @ [target for *_, target in rows],
    )

    effects_df = fit_effects(
        create_df(spark, "terms array<string>, weight long, target double", rows), 2.0
    )
    assert dict(collect_sorted_rows(effects_df, "term", "effect")) == pytest.approx(
        dict(zip(names, expected))
    )


def test_ridge_effects_over_many_terms_and_blocks(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "250"})
    rng = np.random.default_rng(0)
    design = rng.random((2000, 400)) < np.linspace(0.03, 0.005, 400)
    targets = rng.normal(size=2000)
    design[::3, 0] = True
    expected = np.linalg.solve(
        design.T @ design.astype(float) + 1000 * np.eye(400), design.T @ targets
    )
    rows = [
        (np.flatnonzero(terms).astype(str).tolist(), 1, target)
        for terms, target in zip(design, targets)
    ]
    effects_df = fit_effects(
        create_df(spark, "terms array<string>, weight long, target double", rows),
        1000.0,
    )
    assert {
        int(term): effect
        for term, effect in collect_sorted_rows(effects_df, "term", "effect")
    } == pytest.approx(dict(enumerate(expected)), abs=1e-9)


def _generate_points():
    rng = random.Random(0)
    uniform_points = [
        (n % 40, rng.random(), rng.random(), rng.random()) for n in range(200)
    ]
    clustered_points = [(n % 5, 0.5 + rng.random() / 1000, 0.5, 0.5) for n in range(50)]
    return (
        uniform_points
        + clustered_points
        + [(n % 9, 1.0, 1.0, 1.0) for n in range(50)]
        + [(7, 0.0, 0.0, 0.0)] * 20
    )


@pytest.mark.parametrize(
    "points",
    [_generate_points(), [(1, 0.0, 0.0, 0.0), (1, 0.1, 0.0, 0.0), (2, 1.0, 1.0, 1.0)]],
)
def test_nearest_neighbours_match_brute_force(spark, points):
    points_df = create_df(
        spark,
        "id int, owner int, x double, y double, z double",
        [(n, *p) for n, p in enumerate(points)],
    )
    neighbours_df = nearest_neighbours(
        points_df, ["id", "owner"], "owner", ["x", "y", "z"], 3
    )
    expected = []
    for n, (owner, *coords) in enumerate(points):
        distances = sorted(
            np.linalg.norm(np.subtract(coords, other_coords))
            for other_owner, *other_coords in points
            if other_owner != owner
        )
        expected += [
            (n, rank, pytest.approx(distance))
            for rank, distance in enumerate(distances[:3], 1)
        ]
    assert (
        collect_sorted_rows(neighbours_df.select("point.id", "place", "distance"))
        == expected
    )


@pytest.mark.parametrize("n_distinct", [1, 3, 9])
def test_kmeans_maximises_non_empty_clusters(spark, n_distinct):
    points_df = create_df(
        spark, "x double, y double", [(0.1 * n, 0.7) for n in range(n_distinct)] * 3
    )
    assignments = collect_sorted_rows(
        fit_kmeans(points_df, ["x", "y"], first_group="0", k=4), "x", "group"
    )
    assert len({cluster for _, cluster in assignments}) == min(n_distinct, 4)
    assert len(set(assignments)) == n_distinct
