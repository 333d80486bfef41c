"""Window functions that scale to groups of any size.

A standard window sorts an entire group in one task. These operators split each group into ordered blocks, run the
window within each block, and use one summary row per block to carry results across block boundaries.

``accumulate``, ``with_previous_row`` and ``number_runs`` scan their input more than once, so materialize expensive
inputs first.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from playframe.operators.columns import named, with_columns
from playframe.sources.scratch import materialize

_BLOCK_BITS = 16
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"

# Merge a block's running aggregate with the carry from earlier blocks; either may be null.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


def id_block(id_expr: str) -> str:
    """Return a SQL expression that assigns each range of 65,536 consecutive integers to one block."""
    return f"shiftright({id_expr}, {_BLOCK_BITS})"


@dataclass(frozen=True)
class BlockWindow:
    """A window spec partitioned by ``keys`` and totally ordered by ``order``; none of these columns may be null.

    ``block`` is a SQL expression that is non-decreasing in that order, such as the date of a timestamp.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: str
    descending: bool = False

    def reversed(self) -> "BlockWindow":
        return replace(self, descending=not self.descending)

    @property
    def block_keys(self) -> list[str]:
        return [*self.keys, "_block"]

    def inside(self, frame: str = "") -> str:
        """Return the OVER clause for the rows of one block."""
        return self._over(self.block_keys, self.order, frame)

    def across(self, frame: str = "") -> str:
        """Return the OVER clause for the block summaries of one group."""
        return self._over(self.keys, ["_block"], frame)

    def _over(self, keys: Sequence[str], order: Sequence[str], frame: str) -> str:
        order_by = ", ".join(
            f"{column} {'DESC' if self.descending else 'ASC'}" for column in order
        )
        return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} {frame})"


def accumulate(
    rows: DataFrame, window: BlockWindow, **measures: tuple[str, str]
) -> DataFrame:
    """Add running aggregates over all preceding rows in the group, excluding the current row.

    Each measure is ``("sum" | "max" | "min", expression)``. With no values, sum is 0 and min and max are null.
    """
    blocked = with_columns(rows, _block=window.block)
    block_totals = blocked.groupBy(*window.block_keys).agg(
        *named(
            **{
                name: f"{agg_func}({expr})"
                for name, (agg_func, expr) in measures.items()
            }
        )
    )
    carry_exprs = {
        f"_{name}": f"{agg_func}({name}) {window.across(_PRECEDING_FRAME)}"
        for name, (agg_func, _) in measures.items()
    }
    carry_rows = block_totals.select(*window.block_keys, *named(**carry_exprs)).dropna(
        "all", subset=list(carry_exprs)
    )
    running_exprs = {
        name: _MERGE_TEMPLATES[agg_func].format(
            f"{agg_func}({expr}) {window.inside(_PRECEDING_FRAME)}", f"_{name}"
        )
        for name, (agg_func, expr) in measures.items()
    }
    return with_columns(
        blocked.join(carry_rows, window.block_keys, "left"), **running_exprs
    ).drop("_block", *carry_exprs)


def with_previous_row(
    rows: DataFrame, window: BlockWindow, columns: Sequence[str], name: str
) -> DataFrame:
    """Add the struct ``name`` holding ``columns`` from the group's previous row, or null for the first row."""
    sort_key = (
        window.order[0]
        if len(window.order) == 1
        else f"struct({', '.join(window.order)})"
    )
    blocked = with_columns(rows, _block=window.block, _place=sort_key)
    # Compute block boundaries from the keys alone and materialize them, so the planner can broadcast them if small.
    block_ends = blocked.groupBy(*window.block_keys).agg(
        *named(_place="min(_place)" if window.descending else "max(_place)")
    )
    boundaries = materialize(
        with_columns(block_ends, _next=f"lead(_block) {window.across()}").filter(
            "_next IS NOT NULL"
        ),
        "cuts",
    )
    carry_rows = with_columns(
        blocked.join(boundaries, [*window.block_keys, "_place"]), _block="_next"
    )
    combined = blocked.unionByName(carry_rows, allowMissingColumns=True).drop("_place")
    # Set the partition count explicitly: AQE coalesces by compressed size, but a sort holds the whole partition.
    repartitioned = combined.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *window.block_keys,
    )
    fields = ", ".join(
        f"lag({column}) {window.inside()} AS {column}" for column in columns
    )
    previous_row_expr = (
        f"if(row_number() {window.inside()} > 1, struct({fields}), NULL)"
    )
    return (
        with_columns(repartitioned, **{name: previous_row_expr})
        .filter("_next IS NULL")
        .drop("_block", "_next")
    )


def number_runs(
    rows: DataFrame, window: BlockWindow, column: str, name: str
) -> DataFrame:
    """Add ``name``, numbering each group's runs of equal ``column`` values from 1. ``column`` must not be null."""
    blocked = with_columns(rows, _block=window.block)
    flagged = with_columns(
        blocked, _changed=f"if({column} <> lag({column}) {window.inside()}, 1, 0)"
    )
    sort_key = f"struct({', '.join(window.order)})"
    block_summaries = flagged.groupBy(*window.block_keys).agg(
        *named(
            _first=f"min_by({column}, {sort_key})",
            _last=f"max_by({column}, {sort_key})",
            _inner="sum(_changed)",
        )
    )
    carry_rows = (
        with_columns(
            block_summaries, _at_cut=f"if(_first <> lag(_last) {window.across()}, 1, 0)"
        )
        .selectExpr(
            *window.block_keys,
            f"sum(_at_cut + _inner) {window.across(_CUMULATIVE_FRAME)} - _inner AS _carry",
        )
        .filter("_carry > 0")
    )
    change_counts = with_columns(
        flagged, _changed=f"sum(_changed) {window.inside(_CUMULATIVE_FRAME)}"
    )
    joined = change_counts.join(carry_rows, window.block_keys, "left")
    run_number_expr = "int(1 + coalesce(_carry, 0) + _changed)"
    return with_columns(joined, **{name: run_number_expr}).drop(
        "_block", "_changed", "_carry"
    )


def with_lag_lead(
    rows: DataFrame, keys: Sequence[str], position: str, **offset_specs: tuple[str, int]
) -> DataFrame:
    """Add lag and lead columns. ``position`` must number each group's rows from 1 without gaps.

    Each spec is ``(expression, offset)``: -1 is the previous row and 1 the next. Offsets outside the group give null.
    """
    over = _position_window(keys, position)
    window_exprs = {
        name: f"lead({expr}, {offset}) {over}"
        for name, (expr, offset) in offset_specs.items()
    }
    return _with_overlap(
        rows,
        position,
        max(abs(offset) for _, offset in offset_specs.values()),
        window_exprs,
    )


def with_moving_averages(
    rows: DataFrame, keys: Sequence[str], position: str, size: int, **integer_exprs: str
) -> DataFrame:
    """Add moving averages of integer expressions over the last ``size`` rows; ``position`` is as in ``with_lag_lead``."""
    cumulative_window = _position_window(keys, position, _CUMULATIVE_FRAME)
    expired_window = _position_window(
        keys, position, f"ROWS BETWEEN UNBOUNDED PRECEDING AND {size} PRECEDING"
    )

    # Subtract two expanding frames: Spark updates those incrementally but recomputes a sliding frame for every row.
    def rolling_expr(aggregate: str) -> str:
        return f"{aggregate} {cumulative_window} - coalesce({aggregate} {expired_window}, 0)"

    average_exprs = {
        name: f"try_divide({rolling_expr(f'sum({expr})')}, {rolling_expr(f'count({expr})')})"
        for name, expr in integer_exprs.items()
    }
    return _with_overlap(rows, position, size, average_exprs)


def exact_median(
    counts: DataFrame, window: BlockWindow, weight: str, total: str
) -> DataFrame:
    """Compute each group's exact ``median`` from one row per distinct value of the window's single order column.

    ``weight`` is the value's frequency and ``total`` is the sum of the group's weights.
    """
    (value,) = window.order
    ranked = accumulate(counts, window, _below=("sum", weight))
    median_rows = ranked.filter(
        f"2 * _below <= {total} AND {total} <= 2 * (_below + {weight})"
    )
    return median_rows.groupBy(*window.keys).agg(
        *named(median=f"min({value}) / 2 + max({value}) / 2")
    )


def _position_window(keys: Sequence[str], position: str, frame: str = "") -> str:
    return BlockWindow(keys, [position], id_block(position)).inside(frame)


def _with_overlap(
    rows: DataFrame, position: str, overlap: int, window_exprs: dict[str, str]
) -> DataFrame:
    """Add window columns in one shuffle by replicating rows within ``overlap`` of a block boundary across it."""
    target_blocks = f"sequence({id_block(f'{position} - {overlap}')}, {id_block(f'{position} + {overlap}')})"
    replicated = with_columns(rows, _block=f"explode({target_blocks})").filter(
        "_block >= 0"
    )
    return (
        with_columns(replicated, **window_exprs)
        .filter(f"_block = {id_block(position)}")
        .drop("_block")
    )
