"""Exact pairwise comparison of query rows against the candidates in their group, in blocks of bounded size."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playframe.operators.columns import named, with_columns
from playframe.operators.joins import lookup_join


def compare_in_blocks(
    candidates: DataFrame,
    queries: DataFrame,
    payloads: DataFrame,
    block_weight: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare each query with every candidate in its group exactly once, without materializing a row per pair.

    ``candidates`` and ``queries`` have ``group``, ``node`` and ``weight``; ``payloads`` has one row per ``node``.
    Both sides of a group are hash-partitioned into blocks of about ``block_weight``, and
    ``compare(candidates, queries)`` is called on each pair of blocks with the payloads joined in. This splits a large
    group into many small calls that Spark distributes across tasks.
    """
    # In the column names, "host" is the candidate side and "visitor" is the query side.
    members = candidates.selectExpr(
        "group", "node", "weight", "true AS is_host"
    ).unionByName(queries.selectExpr("group", "node", "weight", "false AS is_host"))
    block_counts = members.groupBy("group").agg(
        *named(
            host_blocks=f"ceil(sum(weight) FILTER (WHERE is_host) / {block_weight})",
            visitor_blocks=f"ceil(sum(weight) FILTER (WHERE NOT is_host) / {block_weight})",
        )
    )
    members = lookup_join(
        members,
        block_counts.filter("host_blocks > 0 AND visitor_blocks > 0"),
        ["group"],
        "inner",
    )
    replicated = lookup_join(members, payloads, ["node"], "inner").selectExpr(
        "*",
        "pmod(xxhash64(node), if(is_host, host_blocks, visitor_blocks)) AS own",
        "explode(sequence(0, if(is_host, visitor_blocks, host_blocks) - 1)) AS other",
    )
    blocked = with_columns(
        replicated,
        host_block="if(is_host, own, other)",
        visitor_block="if(is_host, other, own)",
    )

    def compare_block_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        return compare(
            table.filter(table["is_host"]), table.filter(pc.invert(table["is_host"]))
        )

    return blocked.groupBy("group", "host_block", "visitor_block").applyInArrow(
        compare_block_pair, schema
    )
