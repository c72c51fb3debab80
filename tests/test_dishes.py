"""Tests for dish labelling, feature extraction and allergen classifiers."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, when

from tests.support import assert_matches_sql, assert_same_rows, run_sql, write_tables
from varietal.operators.linear_svm import fit_linear_svm
from varietal.plans.dishes import models, queries, sql
from varietal.sources.folders import materialize

RNG = np.random.default_rng(7)
IMAGES = {
    "wide": RNG.integers(0, 256, (2, 3, 3), np.uint8),
    "tall": RNG.integers(0, 256, (47, 18, 3), np.uint8),
    "large": RNG.integers(0, 256, (280, 333, 3), np.uint8),
    "dot": np.full((1, 1, 3), 255, np.uint8),
}
PHOTOS = [
    (f"photos/{name}.jpg", *img.shape, img.tobytes()) for name, img in IMAGES.items()
] + [
    ("photos/cut.jpg", 2, 2, 3, bytes(11)),
    ("photos/grey.jpg", 2, 2, 1, bytes(12)),
    ("photos/negative.jpg", -2, -2, 3, bytes(12)),
    ("photos/overflow.jpg", 2**31 - 1, 2**31 - 1, 3, bytes(3)),
    ("photos/other.png", 2, 2, 3, bytes(12)),
    ("photos/bare.jpg", None, None, None, None),
]
DISHES = [
    *[("wide.jpg", "omelette", "egg_yolk, Milk,\nCRÈME, crème", "Train")] * 2,
    ("tall.jpg", "", "eggs,coconut_milk,豆腐,a", "Train"),
    ("large.jpg", None, "", "Train"),
    ("dot.jpg", "toast", "bread, milk, unseen", "Test"),
    ("cut.jpg", "broth", None, "Train"),
    ("other.png", "stew", "fish", "Test"),
    ("absent.jpg", "soup", "peas", "train"),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("dishes"), dishes=DISHES, dish_photos=PHOTOS
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def features(spark, sample_dir):
    return materialize(queries.feature_table(spark, sample_dir), "test-features")


EXPECTED_SQL = {
    queries.labelled_dishes: sql.LABELLED_DISHES,
    queries.class_balance: sql.CLASS_BALANCE,
    queries.token_counts: sql.TOKEN_COUNTS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED_SQL[query], data_dir)


def reference_resize(image):
    """Zero-pad to a square, then resize with a bilinear interpolation matrix scaled by 400."""
    side = max(image.shape[:2])
    padded = np.zeros((side, side, 3))
    padded[: image.shape[0], : image.shape[1]] = image
    weights = np.zeros((200, side + 1))
    for i in range(200):
        position = min(
            max(Fraction(2 * i + 1, 2) * side / 200 - Fraction(1, 2), 0), side - 1
        )
        lower_idx, fraction = divmod(position, 1)
        weights[i, lower_idx : lower_idx + 2] = 400 * (1 - fraction), 400 * fraction
    channels = weights[:, :side] @ padded.transpose(2, 0, 1) @ weights[:, :side].T
    return (channels.transpose(1, 2, 0).astype(int) + 80_000) // 160_000


def reference_texture_features(image):
    """Compute mean Gabor responses by direct convolution, and GLCM statistics from pixel pairs."""
    luminance = image @ [2125, 7154, 721]
    gabor_means = []
    for degrees, radius in ((0, 30), (45, 22), (90, 30), (180, 30)):
        y, x = np.mgrid[-radius : radius + 1, -radius : radius + 1]
        phase = (
            2
            * np.pi
            * (x * np.cos(np.radians(degrees)) + y * np.sin(np.radians(degrees)))
        )
        kernel = np.exp(-(x**2 + y**2) / 200) * np.cos(phase) / (200 * np.pi)
        padded = np.pad(luminance / 2_550_000, radius, mode="symmetric")
        responses = [
            k * padded[i:, j:][:200, :200].mean()
            for (i, j), k in np.ndenumerate(kernel)
        ]
        gabor_means.append(sum(responses))
    left = (luminance // 10_000)[:, :-5].ravel()
    right = (luminance // 10_000)[:, 5:].ravel()
    a, b = np.r_[left, right], np.r_[right, left]
    return (
        *gabor_means,
        np.abs(a - b).mean(),
        np.corrcoef(a, b)[0, 1] if a.std() else 1.0,
    )


def test_pad_and_resize_matches_reference_exactly(spark, odd_dir):
    expected = [
        (
            f"photos/{name}.jpg",
            max(img.shape[:2]),
            reference_resize(img).astype(np.uint8).tobytes(),
        )
        for name, img in IMAGES.items()
    ]
    assert_same_rows(queries.square_photos(spark, odd_dir), expected)


def test_texture_features_match_direct_convolution(spark, odd_dir):
    expected = [
        (f"photos/{name}.jpg", *reference_texture_features(reference_resize(img)))
        for name, img in IMAGES.items()
    ]
    assert_same_rows(queries.photo_features(spark, odd_dir), expected, tolerance=1e-12)


def test_text_components_match_numpy_svd(spark, data_dir):
    splits = (
        run_sql(data_dir, sql.LABELLED_DISHES)
        .to_pandas()
        .set_index("filename")
        .split_name
    )
    counts_pdf = run_sql(data_dir, sql.TOKEN_COUNTS).to_pandas()
    term_matrix = counts_pdf.pivot(
        index="filename", columns="token", values="token_count"
    )
    term_matrix = term_matrix.reindex(splits.index).fillna(0)
    centred = term_matrix - term_matrix[splits == "Train"].mean()
    _, singular_values, components = np.linalg.svd(
        centred[splits == "Train"], full_matrices=False
    )
    rank = min(15, (singular_values > 1e-9).sum())
    expected = np.pad(
        centred.to_numpy() @ components[:rank].T, [(0, 0), (0, 15 - rank)]
    )

    result_pdf = queries.text_components(spark, data_dir).toPandas()
    scores_by_dish = result_pdf.pivot(
        index="filename", columns="component_no", values="score"
    )
    scores = scores_by_dish.loc[splits.index]
    assert list(scores.columns) == list(range(1, 16))
    signs = np.sign((scores.to_numpy() * expected).sum(axis=0))
    np.testing.assert_allclose(scores, expected * signs, atol=1e-8)
    variances = result_pdf.groupby("component_no").component_variance.first()
    train_scores = expected[splits == "Train"]
    np.testing.assert_allclose(variances, train_scores.var(axis=0, ddof=1), atol=1e-8)


def test_features_are_joined_on_filename_and_standardized_with_train_stats(
    spark, sample_dir, features
):
    features_pdf = features.toPandas().set_index("filename")
    texture_pdf = (
        queries.photo_features(spark, sample_dir).toPandas().set_index("file_path")
    )
    scores_pdf = queries.text_components(spark, sample_dir).toPandas()
    text_pdf = scores_pdf.pivot(
        index="filename", columns="component_no", values="score"
    )
    raw_features = np.hstack(
        [
            texture_pdf.loc["photos/" + features_pdf.index],
            text_pdf.loc[features_pdf.index],
        ]
    )
    train_features = raw_features[features_pdf.split_name == "Train"]
    expected = (raw_features - train_features.mean(axis=0)) / train_features.std(axis=0)
    np.testing.assert_allclose(np.stack(features_pdf.features), expected, atol=1e-6)
    assert len(features_pdf) == len(
        run_sql(sample_dir, f"FROM ({sql.LABELLED_DISHES}) WHERE has_photo")
    )


def test_logistic_regression_matches_newton_solution(features):
    predictions_df = models.LogisticRegression().predict(features)
    pdf = predictions_df.join(
        features.select("filename", "features"), "filename"
    ).toPandas()
    x = np.c_[np.stack(pdf.features), np.ones(len(pdf))]
    is_train = (pdf.split_name == "Train").to_numpy()
    has_allergen = 1 - pdf.label_code.to_numpy()
    weights = np.zeros(22)
    penalty = np.diag([1.0] * 21 + [0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = penalty + 0.1 * (x.T * (is_train * p * (1 - p))) @ x
        gradient = penalty @ weights + 0.1 * x.T @ (is_train * (p - has_allergen))
        weights -= np.linalg.solve(hessian, gradient)
    np.testing.assert_allclose(pdf.allergen_probability, p, atol=0.005)
    assert (pdf.predicted_code == (pdf.allergen_probability < 0.5)).all()


@pytest.mark.parametrize(("c", "dishes"), [(0.1, 1000), (20, 25)])
def test_linear_svm_converges_to_zero_gradient(features, c, dishes):
    train_df = materialize(features.orderBy("filename").limit(dishes), "test-rows")
    weights, intercept = fit_linear_svm(train_df, "features", "label_code", c)
    train_pdf = train_df.toPandas()
    x = np.stack(train_pdf.features)
    y = 2 * train_pdf.label_code.to_numpy() - 1
    dual_coefs = 2 * c * y * np.maximum(1 - y * (x @ weights + intercept), 0)
    np.testing.assert_allclose(
        [*weights, 0], [*(dual_coefs @ x), dual_coefs.sum()], atol=1e-6
    )


def test_held_out_labels_do_not_leak_into_training(features):
    flipped_label = when(col("split_name") == "Test", 1 - col("label_code"))
    flipped_df = features.withColumn(
        "label_code", coalesce(flipped_label, "label_code")
    )
    baseline_preds, flipped_preds = (
        models.LinearSvm().predict(df).drop("label_code")
        for df in (features, flipped_df)
    )
    assert_same_rows(baseline_preds, flipped_preds, tolerance=1e-6)
    assert baseline_preds.where("(score > 0) <> (predicted_code = 1)").isEmpty()


def test_compared_models_meet_accuracy_thresholds(features):
    confusion_pdf = models.compare_models(features).toPandas()
    assert len(confusion_pdf) == 24
    for (_, split), matrix in confusion_pdf.groupby(["model_name", "split_name"]):
        num_correct = matrix.cell_count[
            matrix.label_code == matrix.predicted_code
        ].sum()
        assert (
            matrix.cell_count.sum()
            == features.where(col("split_name") == split).count()
        )
        assert list(matrix.accuracy) == pytest.approx(
            [num_correct / matrix.cell_count.sum()] * 4
        )
        assert matrix.accuracy.min() >= (0.75 if split == "Train" else 0.65)


def test_all_hyperparameter_settings_meet_accuracy_thresholds(features):
    results = models.search_hyperparameters(features).collect()
    assert len({(row.model_name, row.setting) for row in results}) == 9
    assert all(
        row.train_accuracy >= 0.75 and row.test_accuracy >= 0.65 for row in results
    )


@pytest.mark.parametrize(
    "kept",
    [
        "split_name = 'Test'",
        "split_name = 'Train' AND label_code = 0",
        "label_code = 1",
    ],
)
def test_missing_split_or_class_yields_empty_confusion_cells(features, kept):
    cells = models.compare_models(features.where(kept)).collect()
    assert len(cells) == 24
    assert sum(cell.cell_count for cell in cells) == 3 * features.where(kept).count()
    assert all((cell.cell_share is None) == (cell.label_count == 0) for cell in cells)
