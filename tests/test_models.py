"""Compare models with brute-force solutions and evaluate predictions on the held-out season."""

from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from playframe.analytics.queries import teammate_components
from playframe.analytics.teams import STYLE_RATES
from playframe.models import predictions, queries, styles
from playframe.operators.columns import with_columns
from playframe.schemas import FLAGS
from playframe.sources.tables import read_tables
from tests.support import data_dir, create_df, collect_sorted_rows, select


def ridge(observations, penalty):
    """Fit dense ridge regression to (terms, target) pairs and return (count, mean + effect) for each term."""
    term_index = {
        term: n
        for n, term in enumerate({term for terms, _ in observations for term in terms})
    }
    design = np.zeros((len(observations), len(term_index)))
    for row, (terms, _) in enumerate(observations):
        design[row, [term_index[term] for term in terms]] = 1
    targets = np.array([target for _, target in observations], dtype=float)
    effects = np.linalg.solve(
        design.T @ design + penalty * np.eye(len(term_index)),
        design.T @ (targets - targets.mean()),
    )
    fitted = {
        term: (design[:, n].sum(), pytest.approx(targets.mean() + effects[n]))
        for term, n in term_index.items()
    }
    return defaultdict(lambda: (0, pytest.approx(targets.mean())), fitted)


def test_adjusted_plus_minus(spark, folder):
    sql = """
        SELECT coalesce(list((player_id, side)) FILTER (player_id <> '' AND team <> ''), []), yards_gained
        FROM sided_slots WHERE play_type IN ('pass', 'run') AND yards_gained IS NOT NULL
        GROUP BY season, game_key, play_id, yards_gained"""
    fitted = ridge(select(folder, sql, "sided_slots"), 1000)
    assert collect_sorted_rows(queries.adjusted_plus_minus(spark, folder)) == [
        (*term, *fitted[term]) for term in sorted(fitted)
    ]


def test_team_pressure_ratings(spark, folder):
    sql = """
        SELECT l.season, list(([(possession_team, 'offense'), (defteam, 'defense')], was_pressure))
        FROM link_rows l JOIN delivered_rows USING (raw_row)
        WHERE possession_team <> '' AND defteam <> '' AND was_pressure IS NOT NULL GROUP BY ALL ORDER BY 1"""
    expected = []
    for season, plays in select(folder, sql, "link_rows"):
        fitted = ridge(plays, 50)
        for team in sorted({team for team, _ in fitted}):
            (n_offense, pressure_allowed), (n_defense, pressure_generated) = (
                fitted[team, "offense"],
                fitted[team, "defense"],
            )
            expected.append(
                (
                    season,
                    team,
                    n_offense,
                    n_defense,
                    pressure_allowed,
                    pressure_generated,
                )
            )
    assert collect_sorted_rows(queries.team_pressure_ratings(spark, folder)) == expected


DRIVE_STEPS_SQL = """
    SELECT game_key, play_id, play_type, coalesce(points, 0) AS reward,
           (down, least(ydstogo, 11), (yardline_100 + 9) // 10) AS state,
           CASE WHEN lead(posteam) OVER game = posteam AND reward = 0 THEN lead(state) OVER game END AS next_state
    FROM sole_log_rows WHERE posteam <> '' AND down > 0 AND ydstogo > 0 AND yardline_100 > 0
    WINDOW game AS (PARTITION BY game_key ORDER BY play_id)"""


def state_values_by_iteration(folder):
    sql = f"SELECT state, list((reward, next_state)) FROM ({DRIVE_STEPS_SQL}) GROUP BY state"
    transitions, values = dict(select(folder, sql, "sole_log_rows")), {}
    for _ in range(300):
        values = {
            state: fmean(
                reward + values.get(next_state, 0)
                for reward, next_state in transitions[state]
            )
            for state in transitions
        }
    return values, transitions


def test_expected_drive_points(spark, folder):
    values, transitions = state_values_by_iteration(folder)
    expected = [
        (*state, len(transitions[state]), pytest.approx(values[state]))
        for state in sorted(values)
    ]
    assert collect_sorted_rows(queries.expected_drive_points(spark, folder)) == expected


def test_flag_points_added(spark, folder):
    values = state_values_by_iteration(folder)[0]
    points_added = defaultdict(list)
    sql = f"""
        SELECT play_type, reward, state, next_state, [{", ".join(FLAGS)}]
        FROM ({DRIVE_STEPS_SQL}) JOIN charted_plays USING (game_key, play_id, play_type)
        WHERE play_type IN ('pass', 'run')"""
    for play_type, reward, state, next_state, flags in select(
        folder, sql, "charted_plays"
    ):
        for flag, value in zip(FLAGS, flags):
            if value is not None:
                points_added[flag, value, play_type].append(
                    reward + values.get(next_state, 0) - values[state]
                )
    expected = [
        (*key, len(points_added[key]), pytest.approx(fmean(points_added[key])))
        for key in sorted(points_added)
    ]
    assert collect_sorted_rows(queries.flag_points_added(spark, folder)) == expected


def test_teammate_components(spark, folder):
    sql = """
        SELECT team, list(DISTINCT player_id) FROM player_slots
        WHERE gameid IS NOT NULL AND player_id <> '' AND team <> '' GROUP BY season, gameid, team"""
    rosters, components = select(folder, sql, "player_slots"), []
    for _, roster in rosters:
        merged = set(roster).union(
            *(component for component in components if not component.isdisjoint(roster))
        )
        components = [
            merged,
            *(component for component in components if component.isdisjoint(roster)),
        ]
    n_teams = [
        len({team for team, roster in rosters if roster[0] in component})
        for component in components
    ]
    expected = [
        (player, min(component), len(component), n)
        for component, n in zip(components, n_teams)
        for player in component
    ]
    assert collect_sorted_rows(teammate_components(spark, folder)) == sorted(expected)


def style_points(folder):
    rows = select(
        folder,
        f"SELECT (season, team), [{', '.join(STYLE_RATES)}] FROM team_tendencies",
        "team_tendencies",
    )
    return {key: np.array(rates) for key, rates in rows if None not in rates}


def test_similar_offenses(spark, folder):
    points = style_points(folder)
    result = collect_sorted_rows(queries.similar_offenses(spark, folder))
    assert (
        len({(*row[:2], *row[3:5]) for row in result}) == len(result) == 3 * len(points)
    )
    for season, team, rank, other_season, other_team, distance in result:
        distances = {
            key: np.linalg.norm(points[key] - points[season, team])
            for key in points
            if key[1] != team
        }
        assert distance == pytest.approx(distances[other_season, other_team])
        assert distance == pytest.approx(sorted(distances.values())[rank - 1])


def test_team_style_clusters(spark, folder):
    points_by_key = style_points(folder)
    result = collect_sorted_rows(queries.team_style_clusters(spark, folder))
    assert [row[:2] for row in result] == sorted(points_by_key)
    points = np.array([points_by_key[row[:2]] for row in result])
    cluster_ids = np.array([row[2] for row in result])
    assert list(dict.fromkeys(cluster_ids)) == [1, 2, 3, 4]

    centroid_distances = np.array(
        [
            np.linalg.norm(points - points[cluster_ids == n].mean(0), axis=1)
            for n in (1, 2, 3, 4)
        ]
    )
    distances = np.choose(cluster_ids - 1, centroid_distances)
    assert [row[3] for row in result] == pytest.approx(distances)
    assert distances == pytest.approx(centroid_distances.min(0))
    quadrants = (points[:, :2] > points[:, :2].mean(0)) @ [1, 2]
    baseline_inertia = sum(
        ((points[quadrants == n] - points[quadrants == n].mean(0)) ** 2).sum()
        for n in set(quadrants)
    )
    assert (distances**2).sum() <= baseline_inertia + 1e-12


def test_style_centroids_are_saved(spark, tmp_path):
    schema = ", ".join(
        ["season int", "team string", *(f"{name} double" for name in STYLE_RATES)]
    )
    tendencies = create_df(
        spark,
        schema,
        [(2023, "B", *[0.25] * 6), (2023, "A", *[0.5] * 6), (2024, "A", *[0.5] * 6)],
    )
    styles.cluster_styles(tendencies, f"{tmp_path}/centres")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/centres")) == [
        (1, 2, *[0.5] * 6),
        (2, 1, *[0.25] * 6),
    ]


def mean_squared_error(labels_and_probabilities):
    return fmean(
        (label - probability) ** 2
        for label, probability in labels_and_probabilities
        if label is not None
    )


LATEST_SEASON_SQL = "(SELECT max(season) FROM participation_raw)"


def test_pressure_model_beats_base_rate(spark):
    folder = data_dir("sf0.01")
    result = collect_sorted_rows(queries.pressure_model(spark, folder))
    held_out = select(
        folder,
        f"SELECT pid, was_pressure FROM dropbacks WHERE season = {LATEST_SEASON_SQL}",
        "dropbacks",
    )
    assert [row[:2] for row in result] == sorted(held_out)
    ((base_rate,),) = select(
        folder,
        f"SELECT avg(was_pressure::INT) FROM dropbacks WHERE season < {LATEST_SEASON_SQL}",
        "dropbacks",
    )
    assert mean_squared_error(row[1:] for row in result) < 0.95 * mean_squared_error(
        (row[1], base_rate) for row in result
    )


def test_pass_expectation_beats_pass_rate_by_down(spark):
    folder = data_dir("sf0.01")
    plays_sql = "charted_plays WHERE play_type IN ('pass', 'run')"
    latest_season_sql = f"(SELECT max(season) FROM {plays_sql})"
    result = collect_sorted_rows(queries.pass_expectation_model(spark, folder))
    sql = f"SELECT game_key, play_id, play_type = 'pass', down FROM {plays_sql} AND season = {latest_season_sql} ORDER BY ALL"
    held_out = select(folder, sql, "charted_plays")
    assert [row[:3] for row in result] == [row[:3] for row in held_out]
    sql = f"SELECT down, avg((play_type = 'pass')::INT) FROM {plays_sql} AND season < {latest_season_sql} AND down > 0"
    pass_rates = dict(select(folder, f"{sql} GROUP BY ROLLUP (down)", "charted_plays"))
    baseline_mse = mean_squared_error(
        (is_pass, pass_rates[down]) for _, _, is_pass, down in held_out
    )
    assert mean_squared_error(row[2:] for row in result) < 0.95 * baseline_mse


def test_coverage_imputation_beats_majority_class(spark):
    folder = data_dir("sf0.01")
    result = collect_sorted_rows(queries.coverage_imputation(spark, folder))
    plays = select(
        folder,
        f"SELECT pid, defense_coverage_type, season = {LATEST_SEASON_SQL} FROM dropbacks",
        "dropbacks",
    )
    assert [row[:2] for row in result] == sorted(play[:2] for play in plays if play[2])
    ((majority_class, _),) = Counter(
        label for _, label, is_held_out in plays if label and not is_held_out
    ).most_common(1)
    assert (
        fmean(
            (label == prediction) - (label == majority_class)
            for _, label, prediction in result
            if label
        )
        >= 0.1
    )


def test_held_out_season_does_not_leak_into_training(spark, messy_dir, tmp_path):
    raw, stored = read_tables(spark, messy_dir, "participation_raw", "charting_store")
    flipped = with_columns(
        raw, was_pressure="if(season = 2025, NOT was_pressure, was_pressure)"
    )
    original_predictions, flipped_predictions = (
        dict(
            collect_sorted_rows(
                predictions.predict_pressure(df, stored, f"{tmp_path}/{n}"),
                "pid",
                "probability",
            )
        )
        for n, df in enumerate([raw, flipped])
    )
    assert original_predictions and all(
        0 <= probability <= 1 for probability in original_predictions.values()
    )
    assert flipped_predictions == pytest.approx(original_predictions)


@pytest.mark.parametrize(
    "label, chance, coverage",
    [("NULL", 0.5, None), ("1", 1.0, "COVER_1"), ("0", 0.0, "COVER_0")],
)
def test_predictions_with_fewer_than_two_classes(
    spark, messy_dir, tmp_path, label, chance, coverage
):
    raw, stored = read_tables(spark, messy_dir, "participation_raw", "charting_store")
    raw = with_columns(
        raw, was_pressure=f"boolean({label})", defense_coverage_type=f"string({label})"
    )
    assert set(
        collect_sorted_rows(
            predictions.predict_pressure(raw, stored, f"{tmp_path}/a"), "probability"
        )
    ) == {(chance,)}
    coverage_predictions = predictions.suggest_coverages(raw, stored, f"{tmp_path}/b")
    assert set(collect_sorted_rows(coverage_predictions, "predicted_coverage")) == {
        (coverage,)
    }
