"""Read a folder of image files into a photo table.

A decoder converts a column of file contents into a struct of ``height``, ``width``, ``channels``
and ``pixels``. All fields are null if the file can't be decoded.
"""

import io
import logging
import re
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    pandas_udf,
    regexp_extract,
    struct,
    substr,
    substring,
    when,
)

from varietal.sources.folders import qualify_path
from varietal.sources.tables import create_local_table

log = logging.getLogger(__name__)

# Spark ignores files and folders that start with '_' or '.', and can't open a name with a colon.
_SPARK_UNREADABLE_PATH_PATTERN = r"(?:^|/)[_.]|:"
_PAM_HEADER_PATTERN = (
    r"\AP7\nWIDTH ([0-9]+)\nHEIGHT ([0-9]+)\nDEPTH ([0-9]+)\n"
    r"MAXVAL 255\n(?:TUPLTYPE \w+\n)?ENDHDR\n"
)
_MAX_HEADER_BYTES = 128


def decode_pam(content: Column) -> Column:
    """Decode Netpbm PAM (a text header followed by raw pixel bytes) entirely in the JVM."""
    prefix = F.decode(substring(content, 1, _MAX_HEADER_BYTES), "ISO-8859-1")
    header, width, height, depth = (
        regexp_extract(prefix, _PAM_HEADER_PATTERN, i) for i in range(4)
    )
    return struct(
        height.try_cast("int").alias("height"),
        width.try_cast("int").alias("width"),
        depth.try_cast("int").alias("channels"),
        when(header != "", substr(content, length(header) + 1)).alias("pixels"),
    )


def decode_with_pillow(content: Column) -> Column:
    """Decode JPEG, PNG and similar formats. Requires the optional Pillow package on executors."""
    schema = "height int, width int, channels int, pixels binary"
    return pandas_udf(_decode_with_pillow, schema)(content)


def read_photos(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.jpg",
    decode: Callable[[Column], Column] = decode_pam,
) -> DataFrame:
    """Recursively read and decode the matching files, including those Spark ignores or can't open.

    Each row's ``file_path`` is '<folder name>/<relative path>'.
    """
    root = qualify_path(spark, folder)
    binary_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    relative_path = substr("path", lit(len(root) + 2)).alias("name")
    # Filtering on the metadata column prunes files before they are opened.
    is_readable = ~substr("_metadata.file_path", lit(len(root) + 2)).contains(":")
    files = binary_files.where(is_readable).select(relative_path, "content")
    if (
        fallback_files := _read_unsupported_paths_with_arrow(spark, root, pattern)
    ) is not None:
        files = files.unionByName(fallback_files)
    file_path = concat(lit(root.rpartition("/")[2] + "/"), "name").alias("file_path")
    decoded = files.select(file_path, decode(col("content")).alias("photo"))
    return decoded.select("file_path", "photo.*")


def _read_unsupported_paths_with_arrow(
    spark: SparkSession, root: str, pattern: str
) -> DataFrame | None:
    """``(name, content)`` of files such as a camera's '_DSC0001.jpg', which tasks read by Arrow."""
    try:
        fs, base_path = FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", root), safe="/:@")
        )
    except pa.ArrowInvalid:
        log.warning("Arrow can't list %s, so files that Spark hides are missed", root)
        return None
    files = fs.get_file_info(FileSelector(base_path, recursive=True))
    paths = (
        file.path
        for file in files
        if file.is_file and fnmatchcase(file.base_name, pattern)
    )
    relative_paths = (path[len(base_path) + 1 :] for path in paths)
    unsupported_names = [
        (name,)
        for name in relative_paths
        if re.search(_SPARK_UNREADABLE_PATH_PATTERN, name)
    ]

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with fs.open_input_file(f"{base_path}/{name}") as file:
                yield pa.record_batch({"name": [name], "content": [file.read()]})

    if not unsupported_names:
        return None
    return create_local_table(spark, unsupported_names, "name string").mapInArrow(
        read_files, "name string, content binary"
    )


def _decode_with_pillow(contents: pd.Series) -> pd.DataFrame:
    try:
        from PIL import Image
    except ImportError as error:
        raise ImportError(
            "Decoding JPEG or PNG files needs Pillow on the executors."
        ) from error

    def decode(content: bytes) -> tuple:
        try:
            pixels = np.atleast_3d(
                np.asarray(Image.open(io.BytesIO(content)), np.uint8)
            )
        except OSError:
            return None, None, None, None
        return *pixels.shape, pixels.tobytes()

    return pd.DataFrame(
        map(decode, contents), columns=["height", "width", "channels", "pixels"]
    )
