"""Extract six texture features from each dish's photo and fifteen text features from its ingredients.

The vocabulary, principal components and scaling are fitted on the training split only.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    when,
)

from varietal.functions.words import tokens
from varietal.operators.joins import materialize_lookup
from varietal.operators.ordering import with_row_number
from varietal.operators.pca import fit_pca
from varietal.operators.photos import resize_to_square, extract_texture_features
from varietal.operators.scaling import standardize_features
from varietal.plans.dishes.dataset import (
    key_by_filename,
    is_training,
    filter_valid_photos,
)
from varietal.sources.folders import materialize

# Side length of the resized photo, Gabor filter parameters, and co-occurrence pixel offset.
PHOTO_SIZE = 200
GABOR_ANGLES = (0, 45, 90, 180)
GABOR_FREQUENCY = 1.0
GABOR_SIGMA = 10.0
PIXEL_DISTANCE = 5

TEXT_COMPONENTS = 15
DISH_COLUMNS = ("filename", "split_name", "label_code")


def pad_and_resize_photos(photos: DataFrame) -> DataFrame:
    """Pad each valid photo to a square of side ``square_side`` and resize it."""
    valid_photos = filter_valid_photos(photos).withColumn(
        "square_side", greatest("height", "width")
    )
    return resize_to_square(valid_photos, ["file_path", "square_side"], PHOTO_SIZE)


def extract_photo_features(photos: DataFrame) -> DataFrame:
    """Extract four Gabor and two co-occurrence features from each valid photo."""
    return extract_texture_features(
        filter_valid_photos(photos),
        keep=["file_path"],
        size=PHOTO_SIZE,
        angles=GABOR_ANGLES,
        frequency=GABOR_FREQUENCY,
        sigma=GABOR_SIGMA,
        distance=PIXEL_DISTANCE,
    )


def token_counts(labelled_dishes: DataFrame) -> DataFrame:
    """Count the occurrences of each vocabulary token per dish."""
    counts, _ = _build_token_counts_and_vocabulary(labelled_dishes)
    in_vocabulary = counts.filter(col("token_index").isNotNull())
    return in_vocabulary.select(
        "filename", "split_name", "token", "token_index", "token_count"
    )


def compute_text_pca(
    labelled_dishes: DataFrame, k: int = TEXT_COMPONENTS
) -> tuple[DataFrame, list[float]]:
    """Run PCA on the token counts; return each dish's k ``scores`` and the component variances."""
    counts, vocabulary = _build_token_counts_and_vocabulary(labelled_dishes)
    entry = expr("named_struct('index', token_index, 'value', double(token_count))")
    sparse_entries = collect_list(when(col("token_index").isNotNull(), entry)).alias(
        "entries"
    )
    vectors = materialize(
        counts.groupBy(*DISH_COLUMNS).agg(sparse_entries), "word-vectors"
    )
    pca_model = fit_pca(
        vectors.filter(is_training()), "filename", vocabulary.count(), k
    )
    return pca_model.project(vectors, "filename"), pca_model.variances


def compute_text_components(
    labelled_dishes: DataFrame, k: int = TEXT_COMPONENTS
) -> DataFrame:
    """Explode the output of ``compute_text_pca`` to one row per dish and component."""
    pca_scores, variances = compute_text_pca(labelled_dishes, k)
    return pca_scores.select("filename", "split_name", posexplode("scores")).select(
        "filename",
        "split_name",
        (col("pos") + 1).alias("component_no"),
        col("col").alias("score"),
        get(lit(variances), "pos").alias("component_variance"),
    )


def build_feature_table(labelled_dishes: DataFrame, photos: DataFrame) -> DataFrame:
    """Build the standardized photo and text ``features`` for each dish with a valid photo."""
    texture = key_by_filename(extract_photo_features(photos))
    texture_cols = [name for name in texture.columns if name != "filename"]
    pca_scores, variances = compute_text_pca(labelled_dishes)
    features = concat(array(*texture_cols), "scores").alias("features")
    combined = materialize(
        pca_scores.join(texture, "filename").select(*DISH_COLUMNS, features), "features"
    )
    num_features = len(texture_cols) + len(variances)
    scaled = standardize_features(
        combined.filter(is_training()), "features", num_features
    )
    return combined.withColumn("features", scaled)


def _build_token_counts_and_vocabulary(
    labelled_dishes: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return ``token_count`` per dish and ``token``, and the vocabulary, scanning the text once.

    The vocabulary contains every token in the training split, with no minimum frequency, indexed
    alphabetically by ``token_index``. Out-of-vocabulary tokens have a null index, and a dish with
    no tokens has a null token.
    """
    dish_tokens = labelled_dishes.select(
        *DISH_COLUMNS, explode_outer(tokens(col("ingredients"))).alias("token")
    )
    token_count = count("*").cast("int").alias("token_count")
    counts = materialize(
        dish_tokens.groupBy(*DISH_COLUMNS, "token").agg(token_count), "token-counts"
    )
    train_tokens = counts.filter(is_training()).select("token").dropna().distinct()
    numbered = with_row_number(train_tokens, [], ["token"], "position")
    indexed = numbered.selectExpr("token", "int(position - 1) AS token_index")
    vocabulary = materialize_lookup(indexed)
    return counts.join(vocabulary, "token", "left"), vocabulary
