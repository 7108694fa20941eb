"""Read text files as lines with source file metadata. Large files are read in parallel."""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domuscope.sources.files import SharedPath

_BYTE_ORDER_MARK = "\ufeff"
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_MAX_OPEN_FILES = 32


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read each ``raw_line`` under ``paths``, with its ``file_path`` and input split offset (``split_start``)."""
    text_df = spark.read.text([str(path) for path in paths], lineSep="\n")
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return text_df.select(
        "_metadata.file_path", split_start, F.col("value").alias("raw_line")
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the URI, size and modification time of each non-empty file under ``path``, without reading it."""
    files_df = spark.read.format("binaryFile").load(str(path))
    return files_df.select("_metadata.file_path", "length", "modificationTime")


def literal_path(uri: str) -> str:
    """Decode ``uri`` and escape glob characters so that Spark reads exactly that file."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))


def read_first_lines(spark: SparkSession, uris: Sequence[str]) -> list[bytes]:
    """Read only the first line of each file, avoiding a full scan."""
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return list(
            pool.map(lambda uri: SharedPath(spark, unquote(uri)).first_line(), uris)
        )


def file_name() -> Column:
    """Extract the decoded file name from the ``file_path`` URI, preserving literal plus signs."""
    return F.url_decode(
        F.replace(F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B"))
    )


def strip_bom_and_cr(line: Column) -> Column:
    """Strip the leading byte-order mark and trailing carriage returns from a line."""
    cr, bom = F.lit("\r"), F.lit(_BYTE_ORDER_MARK)
    return F.when(
        line.startswith(bom) | line.endswith(cr), F.rtrim(F.ltrim(line, bom), cr)
    ).otherwise(line)


def line_position() -> Column:
    """Return a sort key for line order within a file. It must be computed before any shuffle."""
    return F.struct("split_start", F.monotonically_increasing_id().alias("serial"))


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Compute a short hash that changes when a file under ``path`` is added, removed or rewritten."""
    files_df = list_files(spark, path)
    return files_df.agg(
        F.hex(F.coalesce(F.bit_xor(F.xxhash64(*files_df.columns)), F.lit(0)))
    ).first()[0]
