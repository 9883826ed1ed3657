"""Line-level parsing, validation and schema inference for customer CSV files."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.execution import broadcast_if_small, checkpoint, stored
from holdfast.functions.csv_fields import (
    TYPE_PATTERNS,
    field_text,
    parse_field,
    split_fields,
)
from holdfast.sources.schemas import CUSTOMER_COLUMNS, KEY, LABEL

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
BLOCK_KEY = ["file_name", "block_start"]
LINES_PER_CHUNK = 100_000


def parse_lines(
    lines: DataFrame, columns: Mapping[str, str] = CUSTOMER_COLUMNS, key: str = KEY
) -> DataFrame:
    """Parse each ``raw_line`` into typed ``columns`` and add the rejection reason, if any.

    ``reason`` is null for a valid line, otherwise the first that applies of 'bad_shape' (malformed quoting
    or wrong field count), 'missing_id' and 'bad_value'. ``column_name`` is the leftmost invalid column.
    """
    fields = {name: F.get("_fields", position) for position, name in enumerate(columns)}
    typed = _with_pushdown_barrier(
        lines, _fields=split_fields(F.col("raw_line"))
    ).withColumns(
        {
            name: parse_field(fields[name], data_type)
            for name, data_type in columns.items()
        }
    )
    first_unparsable_col = F.coalesce(
        *(F.when(F.col(name).isNull() & (fields[name] != ""), name) for name in columns)
    )
    is_well_formed = F.size("_fields").eqNullSafe(len(columns))
    error_col = F.when(
        is_well_formed, F.when(F.col(key).isNull(), key).otherwise(first_unparsable_col)
    )
    reason = (
        F.when(~is_well_formed, "bad_shape")
        .when(F.col(key).isNull(), "missing_id")
        .when(F.col("column_name").isNotNull(), "bad_value")
    )
    return (
        _with_pushdown_barrier(typed, column_name=error_col)
        .withColumn("reason", reason)
        .drop("_fields")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines that have a ``line_no``, and add their ``status``. Headers and empty lines are skipped."""
    return parse_lines(lines).withColumn(
        "status", _line_status(F.when(_is_valid(), ACCEPTED).otherwise(REJECTED))
    )


def parse_file_lines(lines: DataFrame) -> DataFrame:
    """Parse raw file lines, to be materialised once. ``raw_line`` is retained only for invalid lines."""
    parsed = parse_lines(lines.withColumn("_row", F.monotonically_increasing_id()))
    return parsed.withColumn("raw_line", F.when(~_is_valid(), F.col("raw_line")))


def classify_stored_lines(parsed: DataFrame) -> DataFrame:
    """Like ``classify_lines``, but for the materialised output of ``parse_file_lines``.

    Only invalid lines get a line number: their position in the block plus the line counts of the file's
    preceding blocks. This avoids processing a whole file in one task and shuffling the valid lines.
    """
    block_offsets = _compute_block_offsets(
        parsed, F.min_by(_is_valid(), "_row").alias("starts_well")
    )
    invalid_lines = (
        parsed.where(~_is_valid())
        .join(block_offsets.select(*BLOCK_KEY, "shift"), BLOCK_KEY)
        .withColumn("line_no", F.col("_row") + F.col("shift"))
        .withColumn("status", _line_status(F.lit(REJECTED)))
    )
    # A file's first line is treated as a header even if it parses as a valid record.
    headers = block_offsets.where("n_before = 0 AND starts_well").selectExpr(
        "first AS _row", "1L AS line_no"
    )
    valid_lines = parsed.where(_is_valid()).join(
        broadcast_if_small(headers), "_row", "left"
    )
    classified = valid_lines.withColumn(
        "status", _line_status(F.lit(ACCEPTED))
    ).unionByName(invalid_lines.drop("shift"))
    return classified.drop("block_start", "_row")


@contextmanager
def judged_file_lines(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield classified file lines, read and parsed only once. The result is valid only inside the ``with`` block."""
    with stored(parse_file_lines(lines)) as parsed:
        yield classify_stored_lines(parsed)


@contextmanager
def numbered_file_lines(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield file lines as ``file_name``, ``line_no`` and ``raw_line``, valid only inside the ``with`` block."""
    with stored(
        lines.withColumn("_row", F.monotonically_increasing_id())
    ) as indexed_lines:
        with_offsets = indexed_lines.join(
            broadcast_if_small(
                _compute_block_offsets(indexed_lines).select(*BLOCK_KEY, "shift")
            ),
            BLOCK_KEY,
        )
        yield with_offsets.select(
            "file_name", (F.col("_row") + F.col("shift")).alias("line_no"), "raw_line"
        )


def accepted_rows(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("status") == ACCEPTED).select(*CUSTOMER_COLUMNS)


def rejected_lines(judged: DataFrame, *extra: str) -> DataFrame:
    """Return each rejected line's location, raw text and rejection reason, so the sender can fix it."""
    rejected = judged.where(F.col("status") == REJECTED)
    return rejected.select(
        *extra, "file_name", "line_no", "raw_line", "reason", "column_name"
    )


def line_counts(judged: DataFrame) -> DataFrame:
    """Count each file's lines by status, and the churned customers among its accepted lines."""
    status = F.col("status")
    return judged.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(status == outcome).alias(f"n_{outcome}")
            for outcome in (SKIPPED, REJECTED, ACCEPTED)
        ),
        F.count_if((status == ACCEPTED) & (F.col(LABEL) == 1)).alias("n_churned"),
    )


# Maps each output table of a load to the function that builds it from classified lines.
OUTPUT_TABLE_BUILDERS = {
    "customers": accepted_rows,
    "rejected_lines": rejected_lines,
    "line_counts": line_counts,
}


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column names and the narrowest type that fits all non-empty values in each column.

    Lines with malformed quoting or a different field count from the header are ignored, as are repeated headers.
    """
    non_empty_lines = lines.where(F.col("raw_line") != "")
    headers = (
        non_empty_lines.where("line_no = 1")
        .select(
            "file_name",
            F.col("raw_line").alias("header"),
            split_fields(F.col("raw_line")).alias("names"),
        )
        .where(F.col("names").isNotNull())
    )
    # Replicate each header per chunk of its file, so that a shuffle join is not skewed by a large file.
    chunk_id = F.floor(F.col("line_no") / LINES_PER_CHUNK).alias("stretch")
    chunks = lines.select("file_name", chunk_id).distinct()
    chunk_headers = chunks.join(
        headers.select("file_name", "header", F.size("names").alias("width")),
        "file_name",
    )
    data_lines = (
        non_empty_lines.where("line_no > 1")
        .select("*", chunk_id)
        .join(broadcast_if_small(chunk_headers), chunks.columns)
        .where(F.col("raw_line") != F.col("header"))
    )
    fields = (
        _with_pushdown_barrier(data_lines, _fields=split_fields(F.col("raw_line")))
        .where(F.size("_fields") == F.col("width"))
        .select("file_name", F.posexplode("_fields").alias("position", "field"))
    )
    column_stats = fields.groupBy("file_name", "position").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("field") == "").alias("n_empty"),
        F.bit_and(_compatible_type_mask(F.col("field"))).alias("fitting"),
    )
    candidate_types = [
        F.when(F.getbit("fitting", F.lit(bit)) == 1, data_type)
        for bit, data_type in enumerate(TYPE_PATTERNS)
    ]
    return (
        headers.select("file_name", F.posexplode("names").alias("position", "name"))
        .join(column_stats, ["file_name", "position"], "left")
        .select(
            "file_name",
            (F.col("position") + 1).alias("position"),
            field_text(F.col("name")).alias("column_name"),
            F.coalesce(*candidate_types, F.lit("string")).alias("data_type"),
            *(
                F.coalesce(count_col, F.lit(0)).alias(count_col)
                for count_col in ("n_rows", "n_empty")
            ),
        )
    )


def _compute_block_offsets(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per file block, with the offset (``shift``) that converts its ``_row`` IDs to line numbers."""
    preceding_blocks = (
        Window.partitionBy("file_name")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return checkpoint(
        df.groupBy(*BLOCK_KEY)
        .agg(F.count("*").alias("size"), F.min("_row").alias("first"), *extra_aggs)
        .withColumn(
            "n_before", F.coalesce(F.sum("size").over(preceding_blocks), F.lit(0))
        )
        .withColumn("shift", F.col("n_before") - F.col("first") + 1)
    )


def _is_valid() -> Column:
    return F.col("reason").isNull()


def _line_status(default_status: Column) -> Column:
    return F.when(
        (F.col("line_no") == 1) | (F.col("raw_line") == ""), SKIPPED
    ).otherwise(default_status)


def _compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of the types the field parses as, or null for an empty field so it does not affect inference.

    A check on the first character rules out most plain text before any regex is evaluated.
    """
    type_bits = {data_type: 1 << index for index, data_type in enumerate(TYPE_PATTERNS)}
    parses_as = {
        data_type: parse_field(field, data_type).isNotNull()
        for data_type in TYPE_PATTERNS
    }
    return (
        F.when(field == "", None)
        .when(~F.ascii(field).between(ord("+"), ord("9")), 0)
        .when(
            parses_as["int"],
            type_bits["int"] | type_bits["bigint"] | type_bits["double"],
        )
        .when(parses_as["bigint"], type_bits["bigint"] | type_bits["double"])
        .when(parses_as["double"], type_bits["double"])
        .when(parses_as["date"], type_bits["date"])
        .otherwise(0)
    )


def _with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so predicate pushdown cannot duplicate them in downstream filters."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
