"""Exact similarity self-join of documents, using the Jaccard similarity of their word shingles.

1. Generate PartEnum signatures for every text. Exact duplicates share a single ``node`` from here on.
2. Count signatures across the corpus. For each text, drop its unique signatures, then up to ``spare`` of its most
   frequent ones, which removes boilerplate. Similar texts are still guaranteed to share a signature.
3. Compare each remaining text with its anchor, the most representative text of its largest bucket. All texts that
   match the same anchor are connected through it, so they are not compared with each other.
4. Group texts by anchor and match result. Compare each text with the members of the other anchor groups that share
   one of its signatures. Comparisons run in bounded blocks, each of which returns only a spanning forest.
5. Compute the connected components of these links to get the near-duplicate groups.
"""

from bisect import bisect_right
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playframe.functions.sql import quoted
from playframe.llm.arrays import flatten_lists, lengths_to_offsets
from playframe.llm.blocks import compare_in_blocks
from playframe.llm.corpus import (
    TEXT_KEY,
    limit_arrow_batches,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from playframe.llm.partenum import PartEnum
from playframe.llm.shingles import OverlapIndex, shingle_sets
from playframe.llm.words import map_batches
from playframe.operators.columns import named, with_columns
from playframe.operators.components import find_connected_components
from playframe.operators.joins import lookup_join
from playframe.sources.scratch import ScratchTables, materialize, eager_shuffle_cleanup

_BAND_TYPE = pa.struct(
    {"band": pa.int64(), "spare": pa.int32(), "signatures": pa.list_(pa.int64())}
)
_SIGNATURES_TYPE = pa.struct({"n_shingles": pa.int64(), "bands": pa.list_(_BAND_TYPE)})
_LINKS_SCHEMA = pa.schema(
    {"node": pa.binary(), "joins": pa.list_(pa.binary()), "n_links": pa.int64()}
)

# Added to each text's shingle count so that blocks of very short texts also have a bounded row count.
_ROW_OVERHEAD_WEIGHT = 100


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) linked by a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``text_key``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component)
    for each row. ``count_links`` adds ``n_links``, the number of other rows linked directly. This requires comparing
    every candidate pair, so runtime is quadratic in the size of a near-duplicate group.

    The threshold is inclusive. Null texts and texts without words never match, and long texts are not truncated.
    Duplicate rows are all returned and counted; rows with the same id but different texts are grouped
    independently. Rows with a null id are linked as usual, and a group whose ids are all null has a null
    ``component_id``. Other columns are ignored, and empty input produces an empty result.
    """
    limit_arrow_batches(docs.sparkSession)
    scheme = PartEnum(threshold)
    texts = docs.select(
        "doc_id", F.expr(TEXT_KEY).alias("node"), sanitize_text().alias("text")
    )
    with eager_shuffle_cleanup(docs.sparkSession), ScratchTables("jaccard") as scratch:
        doc_bands = scratch.keep(
            with_struct_fields(texts, _compute_signatures(scheme, shingle_words)).drop(
                "text"
            )
        )
        doc_nodes = scratch.keep(doc_bands.drop("bands"))
        signatures = doc_bands.selectExpr("node", "inline(bands)").withColumn(
            "signature", F.explode("signatures")
        )
        probes = scratch.keep(
            _select_rarest_signatures(
                signatures, scratch.keep(_count_shared_signatures(signatures))
            )
        )
        scratch.release(doc_bands)

        buckets = scratch.keep(_get_bucket_members(probes))
        candidates = scratch.keep(_build_candidate_sets(texts, buckets, shingle_words))
        anchor_groups = scratch.keep(
            _assign_anchor_groups(candidates, scheme, settle_close=not count_links)
        )
        block_links = scratch.keep(
            compare_in_blocks(
                anchor_groups,
                scratch.keep(_plan_group_comparisons(buckets, anchor_groups)),
                lookup_join(
                    candidates.drop("anchor"),
                    anchor_groups.selectExpr("node", "group AS home"),
                    ["node"],
                    "inner",
                ),
                block_shingles,
                partial(_link_blocks, scheme),
                "node binary, joins array<binary>, n_links bigint",
            )
        )
        anchor_links = anchor_groups.filter("group.close").selectExpr(
            "node AS a", "group.anchor AS b"
        )
        components = find_connected_components(
            anchor_links.union(block_links.selectExpr("node", "explode(joins)"))
        )
        grouped = _with_component_ids(doc_nodes, components)
        if count_links:
            grouped = _with_link_counts(grouped, doc_nodes, block_links)
        return materialize(
            grouped.withColumnRenamed("node", "text_key"), "jaccard-groups"
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_groups`` group, preserving all columns.

    Rows with the same id and text are deduplicated. A group whose ids are all null keeps one row per distinct text.
    """
    key_col = unique_column_name(docs, "_row_key")
    row_num_col = unique_column_name(docs, "_place")
    groups = jaccard_groups(docs, shingle_words, threshold)
    canonical_keys = groups.filter("doc_id <=> component_id").selectExpr(
        f"struct(doc_id, text_key) AS {key_col}"
    )
    sort_cols = ", ".join(
        quoted(name) for name in docs.columns if name.lower() != "text"
    )
    keyed = with_columns(docs, **{key_col: f"struct(doc_id, {TEXT_KEY} AS text_key)"})
    ranked = with_columns(
        keyed,
        **{
            row_num_col: f"row_number() OVER (PARTITION BY {key_col} ORDER BY CAST(struct({sort_cols}) AS string))"
        },
    )
    return (
        ranked.filter(f"{row_num_col} = 1")
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, row_num_col)
    )


def _compute_signatures(scheme: PartEnum, shingle_words: int) -> Column:
    def compute_bands(shingles: np.ndarray) -> tuple:
        bands = scheme.bands(len(shingles))
        return len(shingles), [
            (band.smallest, band.spare, scheme.signatures(shingles, band))
            for band in bands
        ]

    @F.arrow_udf(
        "n_shingles bigint, bands array<struct<band: bigint, spare: int, signatures: array<bigint>>>"
    )
    def signatures_udf(texts: pa.Array) -> pa.Array:
        return map_batches(
            lambda batch: pa.array(
                map(compute_bands, shingle_sets(batch, shingle_words)), _SIGNATURES_TYPE
            ),
            texts,
        )

    return signatures_udf("text")


def _count_shared_signatures(signatures: DataFrame) -> DataFrame:
    """Return the ``frequency`` of each signature that occurs in more than one distinct text."""
    hashed = signatures.selectExpr("signature", "xxhash64(node) AS tag")
    counts = hashed.groupBy("signature").agg(
        *named(frequency="count(*)", shared="min(tag) < max(tag)")
    )
    return counts.filter("shared").drop("shared")


def _select_rarest_signatures(
    signatures: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return each text's shared signatures, excluding the ``spare`` most frequent per band.

    The rarest signature that two similar texts share is always retained.
    """
    ranked = (
        signatures.join(frequencies.hint("merge"), "signature")
        .groupBy("node", "band", "spare")
        .agg(*named(ranked="sort_array(collect_set(struct(frequency, signature)))"))
    )
    scored = with_columns(
        ranked, typicality="aggregate(ranked.frequency, 0L, (total, n) -> total + n)"
    )
    return scored.filter("size(ranked) > spare").selectExpr(
        "node",
        "typicality",
        "explode(slice(ranked.signature, 1, size(ranked) - spare)) AS signature",
    )


def _get_bucket_members(probes: DataFrame) -> DataFrame:
    """Return texts that share a selected signature, with their ``bucket`` (size and most representative text)."""
    buckets = probes.groupBy("signature").agg(
        *named(bucket="struct(count(*) AS size, max(struct(typicality, node)) AS hub)")
    )
    return lookup_join(
        probes.drop("typicality"),
        buckets.filter("bucket.size > 1"),
        ["signature"],
        "inner",
    )


def _build_candidate_sets(
    texts: DataFrame, buckets: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``anchor``, ``copies`` and ``shingles`` of each distinct text that shares a bucket."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, shingle_words)
        return pa.array(
            [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
        )

    @F.arrow_udf("array<bigint>")
    def shingles_udf(column: pa.Array) -> pa.Array:
        return map_batches(shingle_batch, column)

    anchors = buckets.groupBy("node").agg(*named(anchor="max(bucket).hub.node"))
    candidates = lookup_join(texts, anchors, ["node"], "inner")
    deduplicated = candidates.groupBy("node", "anchor").agg(
        *named(copies="count(*)", text="first(text)")
    )
    return deduplicated.select(
        "node", "anchor", "copies", shingles_udf("text").alias("shingles")
    )


def _assign_anchor_groups(
    candidates: DataFrame, scheme: PartEnum, settle_close: bool
) -> DataFrame:
    """Return each candidate's ``weight`` and ``group`` (its anchor and whether it is a confirmed match for it)."""
    size = F.size("shingles").cast("bigint")
    matches_anchor = F.lit(False)
    if settle_close:
        candidates = lookup_join(
            candidates,
            candidates.selectExpr("node AS anchor", "shingles AS theirs"),
            ["anchor"],
            "inner",
        )
        overlap = F.size(F.array_intersect("shingles", "theirs")).cast("bigint")
        matches_anchor = scheme.similar(overlap, size + F.size("theirs") - overlap)
    anchor_group = F.struct(matches_anchor.alias("close"), "anchor")
    return candidates.select(
        "node",
        (size + _ROW_OVERHEAD_WEIGHT).alias("weight"),
        anchor_group.alias("group"),
    )


def _plan_group_comparisons(buckets: DataFrame, anchor_groups: DataFrame) -> DataFrame:
    """Return the anchor groups to compare each text with. In each pair, the group that sorts first probes the other.

    Each text takes its anchor from its largest bucket, so the larger a bucket is, the fewer groups it can contain.
    """
    members = lookup_join(buckets.drop("bucket"), anchor_groups, ["node"], "inner")
    bucket_groups = members.groupBy("signature").agg(
        *named(present="sort_array(collect_set(group))")
    )
    joined = lookup_join(
        members,
        bucket_groups.filter("size(present) > 1 OR NOT present[0].close"),
        ["signature"],
        "inner",
    )
    node_groups = joined.groupBy("node", "weight", "group").agg(
        *named(met="array_distinct(flatten(collect_set(present)))")
    )
    target_groups_sql = (
        "filter(met, other -> other > group OR other = group AND NOT group.close)"
    )
    return node_groups.selectExpr(
        "node", "weight", f"explode({target_groups_sql}) AS group"
    )


def _link_blocks(scheme: PartEnum, hosts: pa.Table, visitors: pa.Table) -> pa.Table:
    """Count the links between two blocks, emitting only spanning forest edges in ``joins``."""
    index = OverlapIndex(_extract_shingle_sets(hosts))
    nodes = hosts["node"].to_pylist()
    copies = hosts["copies"].to_numpy()
    components = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    records = []
    for probe_row, shingles in zip(
        visitors.select(["node", "copies", "home", "group"]).to_pylist(),
        _extract_shingle_sets(visitors),
    ):
        is_match = scheme.similar(*index.overlaps(shingles))
        if probe_row["home"] == probe_row["group"]:
            is_match[: bisect_right(nodes, probe_row["node"])] = False
        if is_match.any():
            roots = np.unique(components[is_match])
            components[np.isin(components, roots)] = roots[0]
            link_counts[is_match] += probe_row["copies"]
            root_nodes = [nodes[root] for root in roots]
            records.append(
                {
                    "node": probe_row["node"],
                    "joins": root_nodes,
                    "n_links": copies[is_match].sum(),
                }
            )
    records += [
        {"node": nodes[i], "joins": [], "n_links": link_counts[i]}
        for i in np.flatnonzero(link_counts)
    ]
    return pa.Table.from_pylist(records, _LINKS_SCHEMA)


def _extract_shingle_sets(block: pa.Table) -> list[np.ndarray]:
    values, lengths = flatten_lists(block["shingles"])
    return np.split(values, lengths_to_offsets(lengths)[1:-1])


def _with_component_ids(doc_nodes: DataFrame, components: DataFrame) -> DataFrame:
    members = with_columns(
        lookup_join(doc_nodes, components, ["node"]), name="coalesce(name, node)"
    )
    min_ids = members.groupBy("name").agg(*named(first_id="min(doc_id)"))
    return lookup_join(members, min_ids, ["name"]).selectExpr(
        *doc_nodes.columns, "if(n_shingles = 0, doc_id, first_id) AS component_id"
    )


def _with_link_counts(
    grouped: DataFrame, doc_nodes: DataFrame, block_links: DataFrame
) -> DataFrame:
    partial_counts = block_links.select("node", "n_links").union(
        doc_nodes.filter("n_shingles > 0").selectExpr("node", "1L")
    )
    totals = partial_counts.groupBy("node").agg(*named(n_links="sum(n_links) - 1"))
    return with_columns(
        lookup_join(grouped, totals, ["node"]), n_links="coalesce(n_links, 0)"
    )
