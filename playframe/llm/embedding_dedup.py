"""Near-duplicate detection for embeddings, using connected components of a nearest-neighbour graph."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.llm.blocks import compare_in_blocks
from playframe.llm.nn_descent import NNDescentConfig, build_neighbour_graph
from playframe.llm.vectors import count_block_links
from playframe.operators.columns import named, with_columns
from playframe.operators.components import find_connected_components
from playframe.operators.joins import lookup_join
from playframe.sources.scratch import ScratchTables, materialize, eager_shuffle_cleanup

_IS_COMPARABLE = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def embedding_groups(
    df: DataFrame,
    threshold: float = 0.93,
    settings: NNDescentConfig = NNDescentConfig(),
    block_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate vectors (``vec_id``, ``embedding``, ``label``) within each label.

    Two vectors are linked if their cosine similarity is at least ``threshold``. Returns one row per vector with
    ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its connected component), ``kept`` (whether it has
    that id) and the search's ``audited_recall``, which is null if no two distinct vectors are linked. The search has
    no false positives but may miss a few links. Exact duplicates are collapsed before searching. A vector whose
    neighbour list is full is compared with its entire component in blocks of ``block_size``, so the list size never
    caps the link count.

    Vectors that are null, empty or zero, contain a null or non-finite element, or have a null label are never linked,
    nor are vectors of different dimensions. Duplicate ids are deduplicated by keeping the greatest (label, embedding),
    and rows with a null id are dropped. Other columns are ignored, and empty input produces an empty result.
    """
    with eager_shuffle_cleanup(df.sparkSession), ScratchTables("embeddings") as scratch:
        vectors = scratch.keep(_with_vector_keys(df))
        nodes = scratch.keep(
            vectors.filter("key IS NOT NULL")
            .groupBy("key")
            .agg(
                *named(
                    node="min(vec_id)",
                    copies="count(*)",
                    label="first(label)",
                    embedding="first(embedding)",
                )
            )
        )
        graph = build_neighbour_graph(nodes, threshold, settings, scratch)
        components = find_connected_components(graph.bridges.toDF("a", "b"))
        neighbour_counts = graph.links.groupBy("node").agg(*named(n_listed="count(*)"))
        members = scratch.keep(
            with_columns(
                lookup_join(
                    lookup_join(nodes, components, ["node"]), neighbour_counts, ["node"]
                ),
                group="coalesce(name, node)",
                crowded=f"coalesce(n_listed, 0) >= {settings.max_neighbours}",
                weight="1",
            )
        )
        counts = _count_links(members, graph.links, threshold, block_size)
        min_ids = members.groupBy("group").agg(*named(first_id="min(node)"))
        results = lookup_join(
            lookup_join(members.select("key", "node", "group"), counts, ["node"]),
            min_ids,
            ["group"],
        )
        grouped = lookup_join(vectors.select("vec_id", "key"), results, ["key"]).select(
            "vec_id",
            *named(
                n_links="coalesce(n_links, 0)",
                component_id="coalesce(first_id, vec_id)",
            ),
            F.expr("vec_id = coalesce(first_id, vec_id) AS kept"),
            F.lit(graph.recall).cast("double").alias("audited_recall"),
        )
        return materialize(grouped, "embedding-groups")


def _with_vector_keys(df: DataFrame) -> DataFrame:
    """Deduplicate by id and add a content hash ``key``, which is null if the vector cannot be compared."""
    deduplicated = df.groupBy(*named(vec_id="bigint(vec_id)")).agg(
        *named(row="max(struct(label, embedding))")
    )
    vectors = deduplicated.filter("vec_id IS NOT NULL").select("vec_id", "row.*")
    return with_columns(
        vectors,
        key=f"if({_IS_COMPARABLE}, unhex(sha2(to_json(struct(label, embedding)), 256)), NULL)",
    )


def _count_links(
    members: DataFrame, links: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Compute ``n_links`` for each node.

    Sums the node's exact duplicates, links involving a saturated node (``crowded``, meaning its neighbour list is
    full), and neighbour-list links between unsaturated nodes.
    """
    saturated_counts = compare_in_blocks(
        members,
        members.filter("crowded"),
        members.select("node", "copies", "crowded", "embedding"),
        block_size,
        partial(count_block_links, threshold),
        "node bigint, n_links bigint",
    )
    unsaturated = members.filter("NOT crowded").select("node", "copies")
    edges = (
        links.select("node", "neighbour")
        .union(links.select("neighbour", "node"))
        .distinct()
    )
    edges = lookup_join(edges, unsaturated.select("node"), ["node"], "inner")
    edge_counts = lookup_join(
        edges, unsaturated.toDF("neighbour", "n_links"), ["neighbour"], "inner"
    ).drop("neighbour")
    duplicates = members.selectExpr("node", "copies - 1")
    return (
        saturated_counts.union(edge_counts)
        .union(duplicates)
        .groupBy("node")
        .agg(*named(n_links="sum(n_links)"))
    )
