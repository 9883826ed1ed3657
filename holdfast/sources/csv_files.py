"""CSV readers: parse well-formed files into DataFrames, or read external files as raw lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from holdfast.sources.inputs import FILE_STREAM_OPTIONS

# RFC 4180 quoting and no whitespace trimming, so that strings round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str | StructType | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files with a header, failing fast on malformed input.

    Large files are split across tasks unless ``line_breaks`` enables multiline fields. If no schema
    is given, it is inferred at the cost of an extra pass over the files.
    """
    options = (
        CSV_OPTIONS
        if line_breaks
        else {name: value for name, value in CSV_OPTIONS.items() if name != "lineSep"}
    )
    reader = spark.read.options(
        **options, multiLine=line_breaks, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(list(paths), schema=schema, inferSchema=schema is None)


def read_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Recursively read the lines of all files in a folder as ``file_name``, ``block_start`` and ``raw_line``.

    Large files are split into blocks and read in parallel. By default, LF, CRLF and CR are all line separators.
    """
    return _read_lines_with_metadata(spark.read, folder, line_end)


def stream_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Stream lines from files as they arrive in the folder, with the same columns as ``read_lines``."""
    return _read_lines_with_metadata(
        spark.readStream.options(**FILE_STREAM_OPTIONS), folder, line_end
    )


def _read_lines_with_metadata(
    reader: DataFrameReader | DataStreamReader, folder: str, line_end: str | None
) -> DataFrame:
    return reader.text(folder, lineSep=line_end, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("raw_line"),
    )
