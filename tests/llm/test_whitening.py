import numpy as np
import pytest
from pyspark.sql import functions as F

from jobmart.llm import whitening
from jobmart.llm.subspace import compute_leading_eigenpairs
from jobmart.llm.whitening import Whitening, fit_whitening, is_finite, whiten

SPECTRA = {
    "flat": np.linspace(1.01, 0.99, 200),
    "power law": 1 / np.arange(1, 301) ** 1.5,
    "steep": 0.3 ** np.arange(100),
    "one giant": np.append(1e6, np.linspace(1.2, 0.8, 99)),
    "low rank": np.append([3.0, 2.0, 1.0], np.zeros(97)),
    "tied beyond the block": np.append(np.ones(60), np.zeros(68)),
    "all equal": np.ones(80),
    "far outlier below": np.append(np.linspace(1.1, 0.9, 199), 0.0),
    "zero": np.zeros(70),
    "fewer dimensions than wanted": np.array([2.0, 1.0]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_solver_finds_leading_eigenpairs_using_only_thin_matrix_products(name):
    spectrum, block_widths = SPECTRA[name], []
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2)).Q
    matrix = basis * spectrum @ basis.T

    def multiply(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    eigenvalues, eigenvectors, residual = compute_leading_eigenpairs(
        multiply, len(spectrum), 16
    )
    assert (
        np.abs(eigenvalues - spectrum[:16]).max() <= 1e-13 * spectrum[0]
        and residual <= 1e-13
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 1e-13 * spectrum[0]
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )
    # An outlier widens the damped interval, shrinking the relative eigengap to 3% and slowing convergence.
    assert max(block_widths) <= 48 and len(block_widths) <= (
        120 if name == "far outlier below" else 60
    )


def test_solver_raises_when_eigenpairs_do_not_converge():
    rng = np.random.default_rng(0)
    with pytest.raises(ArithmeticError):
        compute_leading_eigenpairs(
            lambda block: block + rng.normal(0, 1e-6, block.shape), 8, 2, guard=2
        )


def create_vectors_df(spark, vectors):
    rows = [(row_id, vector, "taken", "taken") for row_id, vector in enumerate(vectors)]
    return spark.createDataFrame(
        rows, "id long, embedding array<double>, vector string, pack string"
    ).repartition(3)


def test_whitening_matches_full_eigendecomposition_with_large_mean(spark):
    valid_vectors = (
        np.random.default_rng(2).normal(size=(300, 24)) * np.linspace(3, 1, 24) + 1e9
    )
    valid_vectors = np.vstack([valid_vectors, valid_vectors[:40]])
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        *([value] + [0.0] * 23 for value in (None, float("nan"), float("-inf"), 1e200)),
    ]
    vectors_df = create_vectors_df(spark, [*valid_vectors.tolist(), *invalid_vectors])

    model = fit_whitening(vectors_df, components=4, guard=8)
    whitened_by_id = dict(whiten(vectors_df, model).select("id", "whitened").collect())

    centred = valid_vectors - 1e9 - (valid_vectors - 1e9).mean(axis=0)
    eigenvalues, eigenvectors = (
        part[..., ::-1]
        for part in np.linalg.eigh(centred.T @ centred / len(valid_vectors))
    )
    expected = centred @ eigenvectors[:, :4] / np.sqrt(eigenvalues[:4])
    whitened = np.array(
        [whitened_by_id.pop(row_id) for row_id in range(len(valid_vectors))]
    )
    assert (
        np.abs(whitened * np.sign((whitened * expected).sum(axis=0)) - expected).max()
        < 1e-9
    )
    assert model.explained == pytest.approx(
        eigenvalues[:4] / eigenvalues.sum(), rel=1e-12
    )
    assert model.count == len(valid_vectors) and model.identity_error < 1e-12
    assert list(whitened_by_id.values()) == [None] * len(invalid_vectors)


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None], [None]),
        ([[0.1, 2.0]] * 3, [[]] * 3),
        ([[0.0, 5.0, 0.0], [3.0, 5.0, 4.0]], [[-1.0], [1.0]]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    vectors_df = create_vectors_df(spark, vectors)
    actual = (
        whiten(vectors_df, fit_whitening(vectors_df), output_col="vector")
        .orderBy("id")
        .collect()
    )
    assert [
        row.vector and [round(value, 12) for value in row.vector] for row in actual
    ] == expected


@pytest.mark.parametrize("count", [0, 20])
def test_reloaded_model_transforms_new_vectors_identically(spark, tmp_path, count):
    vectors = np.random.default_rng(3).normal(size=(count + 5, 3)).tolist()
    model_dir = str(tmp_path / "model")
    model = fit_whitening(create_vectors_df(spark, vectors[5:]), components=2)
    new_vectors_df = create_vectors_df(spark, vectors[:5])
    model.write(spark, model_dir)
    loaded_model = Whitening.read(spark, model_dir)

    assert all(
        np.array_equal(value, getattr(loaded_model, name))
        for name, value in vars(model).items()
    )
    assert sorted(whiten(new_vectors_df, loaded_model).collect()) == sorted(
        whiten(new_vectors_df, model).collect()
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        model.write(spark, model_dir)


def test_fit_scans_input_once_and_uses_largest_modal_dimension_of_finite_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [float("nan"), 1.0],
        [1e60, 1.0],
        [1.0, 1.0, float("inf")],
    ]
    vectors_df = create_vectors_df(
        spark,
        [[1.0, 2.0], [0.0, 0.0, 0.0], *invalid_vectors, [3.0, 4.0], [0.0, 2.0, 0.0]],
    ).coalesce(1)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    model = fit_whitening(vectors_df.mapInArrow(count_rows, vectors_df.schema))
    assert (rows_read.value, model.count, model.dimensions) == (10, 2, 3)
    assert sorted(
        row.id for row in vectors_df.where(is_finite(F.col("embedding"))).collect()
    ) == [0, 1, 8, 9]
    assert sorted(
        row.id for row in whiten(vectors_df, model).dropna(subset="whitened").collect()
    ) == [1, 9]


def test_tree_aggregation_limits_partial_sums_collected_to_driver(spark, monkeypatch):
    x = np.arange(60.0).reshape(20, 3)
    packed_df = spark.createDataFrame(
        [(row.tobytes(),) for row in x], "pack binary"
    ).repartition(25)
    collected = []
    original_collect = type(packed_df).collect
    monkeypatch.setattr(
        type(packed_df),
        "collect",
        lambda df: collected.extend(original_collect(df)) or collected,
    )
    monkeypatch.setattr(whitening, "_VALUES_GATHERED", 27)
    assert np.array_equal(
        whitening._sum_over_vectors(packed_df, 25, 3, lambda batch: batch.T @ batch, 3),
        x.T @ x,
    )
    assert len(collected) == 3
