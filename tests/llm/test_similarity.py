"""Tests comparing the Jaccard similarity join and embedding search with brute-force references."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playframe.errors import DataQualityError
from playframe.llm.embedding_dedup import embedding_groups
from playframe.llm.jaccard import drop_near_duplicates, jaccard_groups
from playframe.llm.nn_descent import NNDescentConfig
from playframe.llm.partenum import PartEnum
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    make_near_duplicate,
    preserves_other_columns,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sampled_from(["0.3", "0.8", "0.85", "1"]),
    st.integers(1, 900),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_shared_signatures_exceed_spare_count_at_threshold(
    threshold, union_size, split_ratio, seed
):
    n_differences = int(union_size * (1 - Fraction(threshold)))
    n_first_only = round(n_differences * split_ratio)
    elements = np.random.default_rng(seed).integers(0, 2**64, union_size, np.uint64)
    first = elements[: union_size - n_differences + n_first_only]
    second = elements[n_first_only:]
    scheme = PartEnum(float(threshold))
    band = scheme.bands(max(len(first), len(second)))[0]
    assert band in scheme.bands(min(len(first), len(second)))
    assert (
        len(
            np.intersect1d(
                scheme.signatures(first, band), scheme.signatures(second, band)
            )
        )
        > band.spare
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    shared_prefix = random_text(1, 60)
    dense_cluster = [
        make_near_duplicate(random_text(2, 120), rng.randint(0, 5), rng)
        for _ in range(120)
    ]
    chain = [random_text(3, 100)]
    for _ in range(25):
        chain.append(make_near_duplicate(chain[-1], 2, rng))
    pairs = [
        make_near_duplicate(random_text(size, size), rng.randint(0, size // 25), rng)
        for size in range(10, 400, 9)
        for _ in "ab"
    ]
    boilerplate = [
        f"{shared_prefix} {random_text(500 + n, n % 20 + 1)}" for n in range(60)
    ]
    at_threshold = [random_text(7, n) for n in (20, 23, 27)]
    short_texts = [
        "one",
        " ONE\n",
        "one two",
        "two one",
        "É a",
        "é a",
        "a a a a a",
        "a a a a",
        "a a",
        "",
        " \t",
        None,
    ]
    rows = dense_cluster + chain + pairs + boilerplate + at_threshold + short_texts
    rng.shuffle(rows)
    return dict(enumerate(rows))


@pytest.mark.parametrize(
    "width, threshold, count_links", [(4, "0.85", False), (5, "0.8", True)]
)
def test_jaccard_groups_match_brute_force(spark, texts, width, threshold, count_links):
    groups_df = jaccard_groups(
        documents(spark, texts),
        width,
        float(threshold),
        count_links,
        block_shingles=3000,
    )
    expected = brute_force.jaccard_rows(texts, width, threshold)
    assert collect_sorted_rows(groups_df.drop("text_key")) == [
        row if count_links else row[:-1] for row in expected
    ]


def test_deduplication_keeps_one_row_per_group_for_edge_cases(spark):
    extra_docs_df = documents(
        spark,
        [
            (5, random_text(4, 60_000)),
            (None, "alone"),
            (None, "alone"),
            (1, "another text"),
        ],
    )
    docs_df = make_edge_case_documents(spark, "a few words").union(
        with_conflicting_columns(extra_docs_df)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert preserves_other_columns(docs_df, deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(jaccard_groups(documents(spark, {}))) == []
    assert (
        collect_sorted_rows(embedding_groups(create_df(spark, EMBEDDINGS_SCHEMA, [])))
        == []
    )


@pytest.fixture(scope="module")
def vectors():
    """Return labelled vectors: random, near-threshold pairs, a loose cluster and a duplicate cluster (1/3 of rows)."""
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(600, 24))
    pairs = random_vectors[:150] + 0.35 * rng.normal(size=(150, 24))
    loose_cluster = random_vectors[200] + 0.25 * rng.normal(size=(50, 24))
    dense_cluster = random_vectors[202] + 0.01 * rng.normal(size=(300, 24))
    labels = np.concatenate([np.arange(750) % 2, np.zeros(440, int), np.ones(10, int)])
    return (
        np.vstack(
            [
                random_vectors,
                pairs,
                loose_cluster,
                dense_cluster,
                dense_cluster[[0] * 100],
            ]
        ).astype(np.float32),
        labels,
    )


def embeddings(spark, vectors):
    matrix, labels = vectors
    return create_df(
        spark,
        EMBEDDINGS_SCHEMA,
        list(zip(range(len(labels)), matrix.tolist(), labels.tolist())),
    )


def test_embedding_groups_match_brute_force(spark, vectors):
    groups_df = embedding_groups(
        embeddings(spark, vectors),
        0.93,
        NNDescentConfig(leaf_size=48, min_recall=1),
        block_size=128,
    )
    assert collect_sorted_rows(
        groups_df, "vec_id", "n_links", "component_id"
    ) == brute_force.cosine_rows(*vectors, 0.93)
    assert groups_df.filter(
        "kept <> (vec_id = component_id) OR audited_recall < 1"
    ).isEmpty()


def test_low_audited_recall_raises_data_quality_error(spark, vectors):
    with pytest.raises(DataQualityError, match="audited recall"):
        embedding_groups(
            embeddings(spark, vectors),
            0.93,
            NNDescentConfig(trees=1, leaf_size=2, max_passes=1),
        )


@pytest.fixture(scope="module")
def pairs_beside_a_heap():
    """Return labelled vectors: isolated pairs, then a dense near-duplicate cluster, then random vectors.

    For n < 100, rows n and n + 100 have a cosine similarity just above the threshold.
    """
    rng = np.random.default_rng(1)
    planes = np.linalg.qr(rng.normal(size=(100, 64, 2))).Q
    pairs = planes @ [1, 0], planes @ [0.931, np.sqrt(1 - 0.931**2)]
    dense_cluster = rng.normal(size=64) + 0.01 * rng.normal(size=(1500, 64))
    return np.vstack([*pairs, dense_cluster, rng.normal(size=(1300, 64))]).astype(
        np.float32
    ), np.zeros(3000, int)


def test_search_finds_isolated_pairs_despite_dense_cluster(spark, pairs_beside_a_heap):
    groups_df = embedding_groups(
        embeddings(spark, pairs_beside_a_heap),
        0.93,
        NNDescentConfig(trees=2, leaf_size=32),
    )
    assert (
        groups_df.filter("vec_id < 200 AND component_id = vec_id - 100").count() >= 99
    )


def test_small_audit_detects_missed_pairs_despite_dense_cluster(
    spark, pairs_beside_a_heap
):
    single_pass_config = NNDescentConfig(
        trees=2, leaf_size=32, audit_size=16, audit_linked=30, max_passes=1
    )
    with pytest.raises(DataQualityError, match="audited recall"):
        embedding_groups(
            embeddings(spark, pairs_beside_a_heap), 0.93, single_pass_config
        )


def test_audited_recall_is_null_without_similar_pairs(spark):
    groups_df = embedding_groups(embeddings(spark, (np.eye(2), np.zeros(2, int))))
    assert collect_sorted_rows(groups_df, "vec_id", "audited_recall") == [
        (0, None),
        (1, None),
    ]


def test_embedding_groups_handle_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        (10 + 2 * n + copy_index, vector, 0)
        for n, vector in enumerate(invalid_vectors)
        for copy_index in (0, 1)
    ]
    rows += [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [3e38, 0.0], 0),
        (None, [1.0, 0.0], 0),
    ]
    rows += [
        (3, [1.0, 0.0], 1),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0, 0.0], 0),
    ]
    groups_df = embedding_groups(
        with_conflicting_columns(create_df(spark, EMBEDDINGS_SCHEMA, rows)),
        threshold=1.0,
    )
    singletons = [(n, 0, n, True) for n in [3, 4, 5, 6, *range(10, 22)]]
    assert collect_sorted_rows(groups_df.drop("audited_recall")) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *singletons,
    ]
