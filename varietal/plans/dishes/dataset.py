"""Split and label the dishes, and join them to their photos."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, substr, when

from varietal.functions.parsing import empty_as_null
from varietal.functions.words import contains_any_word
from varietal.sources.csv_files import read_csv
from varietal.sources.photo_files import decode_pam, read_photos
from varietal.sources.tables import SCHEMAS

# Ingredients treated as allergens.
ALLERGENS = (
    "milk",
    "egg",
    "peas",
    "peanut",
    "soy",
    "fish",
    "mustard",
    "wheat",
    "almonds",
    "cashews",
    "oats",
    "bread",
)
# Class labels, encoded in alphabetical order, so dishes with an allergen have code 0.
LABELS = ("contains_allergen", "doesnot_contains_allergen")

TRAIN, TEST = SPLITS = ("Train", "Test")
PHOTO_FOLDER = "photos"


def read_dishes_and_photos(
    spark: SparkSession, data_dir: str, decode: Callable[[Column], Column] = decode_pam
) -> tuple[DataFrame, DataFrame]:
    """Read dishes from ``<data_dir>/dishes.csv`` and photos from ``<data_dir>/photos/*.jpg``."""
    dishes = read_csv(spark, f"{data_dir}/dishes.csv", SCHEMAS["dishes"])
    return dishes, read_photos(spark, f"{data_dir}/{PHOTO_FOLDER}", decode=decode)


def is_training() -> Column:
    """Return a predicate that is true for dishes in the training split."""
    return col("split_name") == TRAIN


def label_dishes(dishes: DataFrame, allergens: Sequence[str] = ALLERGENS) -> DataFrame:
    """Deduplicate the train and test dishes and label them by allergen words in the ingredients."""
    label_code = when(contains_any_word(col("ingredients"), allergens), 0).otherwise(1)
    return (
        dishes.filter(col("benchmark_a").isin(*SPLITS))
        .dropDuplicates(["filename"])
        .withColumn("label_code", label_code)
        .select(
            "filename",
            col("benchmark_a").alias("split_name"),
            *[
                empty_as_null(col(name)).alias(name)
                for name in ("dish_name", "ingredients")
            ],
            get(lit(list(LABELS)), "label_code").alias("allergen_label"),
            "label_code",
        )
    )


def filter_valid_photos(photos: DataFrame) -> DataFrame:
    """Keep three-channel photos with complete pixel data and a path ending in '.jpg'."""
    return photos.filter(
        "endswith(file_path, '.jpg') AND channels = 3 AND height > 0 AND width > 0"
        " AND length(pixels) = 3D * height * width"
    )


def key_by_filename(photos: DataFrame) -> DataFrame:
    """Replace ``file_path`` with the dish join key ``filename`` in a photo or feature table."""
    prefix = f"{PHOTO_FOLDER}/"
    path = col("file_path")
    filename = substr(path, lit(len(prefix) + 1))
    return (
        photos.filter(path.startswith(prefix))
        .withColumn("filename", filename)
        .drop("file_path")
    )


def with_has_photo(labelled_dishes: DataFrame, photos: DataFrame) -> DataFrame:
    """Add ``has_photo``, which is true for dishes with a valid photo."""
    photo_flags = key_by_filename(filter_valid_photos(photos)).select(
        "filename", lit(True).alias("has_photo")
    )
    return labelled_dishes.join(photo_flags, "filename", "left").fillna(
        {"has_photo": False}
    )


def compute_class_balance(labelled_dishes: DataFrame) -> DataFrame:
    """Count dishes per split and label, and compute each label's share of its split."""
    counts = labelled_dishes.groupBy("split_name", "allergen_label").agg(
        count("*").alias("dish_count")
    )
    split_total = F.sum("dish_count").over(Window.partitionBy("split_name"))
    return counts.withColumn("split_share", col("dish_count") / split_total)
