"""Play-level predictions. Each model is trained on earlier seasons and scores the latest season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playframe.codes import FORMATIONS
from playframe.functions.football import IS_SCRIMMAGE
from playframe.models.classifier import (
    one_hot_encode,
    train_classifier,
    with_predictions,
    min_max_scale,
)
from playframe.plans.matched import LOG_PLAY_KEYS, charted_plays, dropbacks
from playframe.plans.participation import with_labels
from playframe.sources.scratch import materialize

PRESSURE_FEATURES = [
    *min_max_scale("n_pass_rushers", 1, 11),
    *min_max_scale("n_blitzers", 0, 7),
    *one_hot_encode("is_play_action", [True, False]),
    *one_hot_encode("is_screen_pass", [True, False]),
    *one_hot_encode("qb_location", FORMATIONS),
    *min_max_scale("defenders_in_box", 1, 11),
    *min_max_scale("rint(time_to_throw * 10)", 2, 120),
]

# Yards-to-go buckets (short, medium, long and very long), numbered from 1.
_DISTANCE_BAND = "1 + int(ydstogo > 2) + int(ydstogo > 5) + int(ydstogo > 10)"

PASS_FEATURES = [
    *one_hot_encode("down", range(1, 5)),
    *(
        band
        for down in range(1, 5)
        for band in one_hot_encode(
            f"if(down = {down}, {_DISTANCE_BAND}, 0)", range(1, 5)
        )
    ),
    *min_max_scale("yardline_100", 1, 99),
    *one_hot_encode("(yardline_100 <= 5)", [True]),
    *one_hot_encode("qtr", range(1, 5)),
    *one_hot_encode("qb_location", FORMATIONS),
    *one_hot_encode("is_motion", [True, False]),
    *one_hot_encode("is_no_huddle", [True, False]),
]

COVERAGE_FEATURES = [
    *one_hot_encode("if(n_blitzers > 3, 3, n_blitzers)", range(4)),
    *min_max_scale("n_pass_rushers", 1, 11),
    *min_max_scale("coalesce(n_defense_box, defenders_in_box)", 1, 11),
    *one_hot_encode("defense_man_zone_type", ["MAN", "ZONE"]),
]

# Fall back to a probability of 0.5 when the training set is empty.
_POSITIVE_PROBABILITY = (
    "if(size(chances) = 0, 0.5D, coalesce(chances['true'], 0D)) AS probability"
)


def predict_pressure(
    raw_df: DataFrame, charting_df: DataFrame, model_path: str
) -> DataFrame:
    """Predict the probability of pressure for each dropback in the latest season."""
    participation = raw_df.select(
        "pid", "season", "was_pressure", "defenders_in_box", "time_to_throw"
    )
    plays = dropbacks(
        participation,
        charting_df,
        ["n_blitzers", "is_play_action", "is_screen_pass", "qb_location"],
    )
    plays = materialize(plays, "dropbacks")
    scored = _fit_and_score(
        plays, _get_latest_season(raw_df), PRESSURE_FEATURES, "was_pressure", model_path
    )
    return scored.selectExpr("pid", "was_pressure", _POSITIVE_PROBABILITY)


def predict_passes(
    charting_df: DataFrame, pbp_df: DataFrame, model_path: str
) -> DataFrame:
    """Predict the probability of a pass for each play in the latest season, using only pre-snap features."""
    pre_snap_columns = [
        "down",
        "ydstogo",
        "yardline_100",
        "qtr",
        "qb_location",
        "is_motion",
        "is_no_huddle",
    ]
    plays = charted_plays(charting_df, pbp_df).filter(IS_SCRIMMAGE)
    plays = plays.selectExpr(
        *LOG_PLAY_KEYS, "season", "play_type = 'pass' AS is_pass", *pre_snap_columns
    )
    plays = materialize(plays, "scrimmage-plays")
    scored = _fit_and_score(
        plays, _get_latest_season(plays), PASS_FEATURES, "is_pass", model_path
    )
    return scored.selectExpr(*LOG_PLAY_KEYS, "is_pass", _POSITIVE_PROBABILITY)


def suggest_coverages(
    raw_df: DataFrame, charting_df: DataFrame, model_path: str
) -> DataFrame:
    """Predict the most likely coverage for each dropback in the latest season, labelled or not."""
    participation = raw_df.select(
        "pid",
        "season",
        "defense_coverage_type",
        "defenders_in_box",
        "defense_man_zone_type",
    )
    plays = materialize(
        with_labels(
            dropbacks(participation, charting_df, ["n_blitzers", "n_defense_box"])
        ),
        "dropbacks",
    )
    scored = _fit_and_score(
        plays,
        _get_latest_season(raw_df),
        COVERAGE_FEATURES,
        "defense_coverage_type",
        model_path,
    )
    return scored.selectExpr(
        "pid", "defense_coverage_type AS coverage", "likeliest AS predicted_coverage"
    )


def _get_latest_season(df: DataFrame) -> int:
    return df.selectExpr("coalesce(max(season), 0)").first()[0]


def _fit_and_score(
    plays: DataFrame, season: int, features: Sequence[str], label: str, path: str
) -> DataFrame:
    train_classifier(plays.filter(f"season < {season}"), features, label, path)
    return with_predictions(plays.filter(f"season = {season}"), path)
