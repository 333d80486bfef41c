"""Expected total reward from each state of an absorbing Markov chain."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playframe.operators.columns import named, with_columns


def solve_state_values(steps: DataFrame) -> DataFrame:
    """Solve the Bellman equations exactly for each state's ``value``.

    A state's value is the mean, over its ``n_steps`` observations, of the reward plus the next state's value.
    ``steps`` has columns ``state``, ``reward`` and ``next_state``, which is null for terminal steps. Spark aggregates
    them to one row per transition, and the system is solved on the driver as a dense matrix. The state space must
    therefore be fixed, with at most a few thousand states regardless of the input size.
    """
    transitions = steps.groupBy("state", "next_state").agg(
        *named(n_steps="count(*)", reward="double(sum(reward))")
    )
    transitions = with_columns(
        transitions,
        source="to_json(struct(state))",
        target="to_json(struct(next_state AS state))",
    )
    transitions = transitions.toArrow().sort_by(
        [("source", "ascending"), ("target", "ascending")]
    )

    state_keys = transitions["source"].unique()
    source_idx = pc.index_in(transitions["source"], state_keys).to_numpy()
    # The terminal state gets an extra column. Its value is zero, so it is excluded from the linear system.
    target_idx = (
        pc.index_in(transitions["target"], state_keys)
        .fill_null(len(state_keys))
        .to_numpy()
    )
    counts = np.zeros((len(state_keys), len(state_keys) + 1), np.int64)
    np.add.at(counts, (source_idx, target_idx), transitions["n_steps"].to_numpy())
    n_steps = counts.sum(axis=1)
    rewards = np.bincount(source_idx, transitions["reward"].to_numpy(), len(state_keys))
    values = np.linalg.solve(np.diag(n_steps) - counts[:, :-1], rewards)
    states = transitions["state"].take(pc.index_in(state_keys, transitions["source"]))
    return steps.sparkSession.createDataFrame(
        pa.table({"state": states, "n_steps": n_steps, "value": values})
    )
