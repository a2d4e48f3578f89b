from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from salesmart.llm import embedding_dedup, jobs
from salesmart.llm.arrays import component_labels
from salesmart.llm.embedding_dedup import find_embedding_duplicates
from salesmart.llm.lattice import LatticeHash, nearest_e8, nearest_facet_step
from tests.llm.corpora import CONFLICTING_COLUMNS
from tests.support import sort_rows, rows

SCHEMA = "vec_id long, embedding array<double>"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def e8_roots():
    steps = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
    return steps[(np.square(steps).sum(axis=1) == 2) & (steps.sum(axis=1) % 2 == 0)]


def brute_force(vectors):
    adjacency = (units(vectors) @ units(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    return adjacency.sum(axis=1), component_labels(len(vectors), *np.nonzero(adjacency))


def deduplicate(spark, vectors, **options):
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    return np.array(rows(find_embedding_duplicates(df, **options))).T[1:]


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 2, (2000, 8))
    nearest = nearest_e8(points)
    assert len(e8_roots()) == 240
    assert np.all(nearest.sum(axis=1) % 2 == 0) and np.all(
        nearest % 1 == nearest[:, :1] % 1
    )
    assert ((points - nearest) @ e8_roots().T).max() <= 1


def test_nearest_facet_step_matches_brute_force():
    points = np.random.default_rng(5).normal(0, 2, (5000, 8))
    roots = e8_roots()
    offsets = points - nearest_e8(points)
    assert np.array_equal(
        nearest_facet_step(offsets), roots[(offsets @ roots.T).argmax(axis=1)]
    )


def test_boundary_and_centre_points_get_valid_cell_and_neighbour():
    points = np.vstack(
        [np.random.default_rng(7).integers(-4, 5, (2000, 8)) / 4, np.zeros(8)]
    )
    roots = e8_roots()
    nearest = nearest_e8(points)
    assert (
        np.all(nearest.sum(axis=1) % 2 == 0)
        and ((points - nearest) @ roots.T).max() <= 1
    )
    assert set(map(tuple, nearest_facet_step(points - nearest))) <= set(
        map(tuple, roots)
    )


def test_pair_is_assigned_to_first_shared_primary_cell():
    lattice = LatticeHash(tables=6, blocks=3, seed=0)
    rng = np.random.default_rng(6)
    vectors = units(rng.normal(size=(1, 16)) + rng.normal(0, 0.3, (40, 16)))
    tables = [lattice.cells(vectors, table).tolist() for table in range(lattice.tables)]

    def find_first_shared_cell(left, right):
        candidates = ((cells[i][0], cells) for cells in tables for i in (left, right))
        return next(
            (
                primary
                for primary, cells in candidates
                if primary in cells[left] and primary in cells[right]
            ),
            0,
        )

    left_indices, right_indices = np.triu_indices(len(vectors), 1)
    expected = list(map(find_first_shared_cell, left_indices, right_indices))
    assert 0 < expected.count(0) < len(expected)
    assert (
        lattice.first_meetings(vectors, left_indices, right_indices).tolist()
        == expected
    )


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base = units(rng.normal(size=(1000, 64)))
    orthogonal = rng.normal(size=(1000, 64))
    orthogonal = units(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.950001, 0.949999], 500)[:, None]
    degrees, _, _ = deduplicate(
        spark,
        np.vstack([base, 3 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]),
    )
    assert (
        degrees.max() == 1
        and degrees[:500].mean() >= 0.97
        and not degrees[500:1000].any()
    )


@pytest.mark.parametrize("tile_vectors", [256, 16])
def test_each_cluster_edge_is_counted_once(spark, tile_vectors):
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.normal(size=(104, 32)), [150, 20, 5, 2, *[1] * 100], axis=0)
    vectors = centres + rng.normal(0, 0.05, centres.shape)
    vectors = rng.permutation(np.vstack([vectors, vectors[140:160], vectors[[0] * 30]]))
    degrees, components, is_kept = deduplicate(
        spark, vectors, tile_vectors=tile_vectors
    )
    assert np.array_equal([degrees, components], brute_force(vectors))
    assert np.array_equal(is_kept, components == np.arange(len(vectors)))


def test_dense_cluster_skips_internal_comparisons_but_matches_nearby_vectors(
    spark, monkeypatch
):
    row_counts, verify = [], embedding_dedup._verified
    monkeypatch.setattr(
        embedding_dedup,
        "_verified",
        lambda *args: row_counts.append(args[0].count()) or verify(*args),
    )
    rng = np.random.default_rng(3)
    noise = np.repeat([0.08, 0.27, 0.5], [1500, 2, 2])[:, None] * units(
        rng.normal(size=(1504, 64))
    )
    vectors = units(rng.normal(size=(1, 64))) + noise
    degrees, labels, _ = deduplicate(spark, vectors, tile_vectors=8)
    true_degrees, true_labels = brute_force(vectors)
    assert np.array_equal(labels, true_labels) and np.all(
        (0.97 * true_degrees <= degrees) & (degrees <= true_degrees)
    )
    assert sum(row_counts) < 60 * len(vectors)


def test_matches_near_threshold_are_independent_of_pass_count(spark):
    rng = np.random.default_rng(4)
    centres = np.repeat(units(rng.normal(size=(100, 32))), 3, axis=0)
    vectors = centres + 0.22 * units(rng.normal(size=centres.shape))
    single_pass = deduplicate(spark, vectors, tables_per_pass=100)
    assert single_pass[0].sum() > 200 and np.array_equal(
        deduplicate(spark, vectors, tables_per_pass=3), single_pass
    )


def test_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
        (22, [1.0, 2.0, 0.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid), *valid, (23, [-1.0, -2.0]), (None, None)], SCHEMA
    )
    df = df.select("*", *[lit(1).alias(name) for name in CONFLICTING_COLUMNS])
    matched = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert rows(find_embedding_duplicates(df)) == sort_rows(
        [(n, 0, n, True) for n in (*range(12), 22, 23, None)] + matched
    )


def test_empty_input(spark):
    assert rows(find_embedding_duplicates(spark.createDataFrame([], SCHEMA))) == []


def test_job_matches_brute_force(spark, small_extracts):
    ids, vectors = zip(
        *rows(
            jobs.read_table(spark, small_extracts, "embeddings"), "vec_id", "embedding"
        ),
        strict=True
    )
    degrees, components = brute_force(np.array(vectors))
    expected = [
        (vec_id, degrees[i], ids[components[i]], components[i] == i)
        for i, vec_id in enumerate(ids)
    ]
    assert rows(jobs.similar_embeddings(spark, small_extracts)) == expected
