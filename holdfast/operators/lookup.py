"""Lookup tables that map text values to numbers, such as category indexes or model weights."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.execution import MAX_BROADCAST_BYTES, checkpoint_with_size
from holdfast.operators.skew import find_hot_keys, skewed_lookup_join

MAX_INLINE_ENTRIES = 256


class TextLookup:
    """A lookup table that maps each unique (``column_name``, ``text_value``) pair to a ``value``.

    The lookup strategy is chosen per column by size and does not affect the result. Small lookups are
    inlined as map literals, and larger ones are broadcast if they fit. Only free-text columns that are
    too large to broadcast use a shuffle join.
    """

    def __init__(
        self,
        entries: DataFrame,
        max_inline: int = MAX_INLINE_ENTRIES,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.entries = entries.select("column_name", "text_value", "value")
        self._max_broadcast_bytes = max_broadcast_bytes
        # Collect each column's count and first max_inline entries in one job. The limit also bounds each task's output.
        row_number = F.row_number().over(
            Window.partitionBy("column_name").orderBy("text_value")
        )
        first_entries = self.entries.withColumn("place", row_number).where(
            F.col("place") <= max_inline
        )
        collected_rows = first_entries.unionByName(
            self.entries.groupBy("column_name").count(), allowMissingColumns=True
        ).collect()
        self._sizes = {
            row.column_name: row["count"] for row in collected_rows if row.place is None
        }
        self._inline = [row for row in collected_rows if row.place is not None]
        high_cardinality_cols = [
            column for column, size in self._sizes.items() if size > max_inline
        ]
        self._tables = {
            column: checkpoint_with_size(
                self.entries.where(F.col("column_name") == column)
            )
            for column in high_cardinality_cols
        }

    def sizes(self) -> dict[str, int]:
        """Return the number of entries per column."""
        return dict(self._sizes)

    def attach(
        self,
        df: DataFrame,
        output_cols: Mapping[str, str],
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Look up each text column in ``output_cols`` and add its value under the mapped name, or null if unmatched.

        Shuffle joins salt the hot keys found in ``df``. Hot keys cannot be detected on a stream, so pass
        a representative batch DataFrame as ``like``, such as the rows received so far.
        """
        like = df if like is None else like
        inline_lookups = {
            output_col: self._inlined(column)
            for column, output_col in output_cols.items()
            if column not in self._tables
        }
        result = df.withColumns(inline_lookups) if inline_lookups else df
        for column in (column for column in output_cols if column in self._tables):
            entries_df, size_bytes = self._tables[column]
            lookup_df = entries_df.select(
                F.col("text_value").alias(column),
                F.col("value").alias(output_cols[column]),
            )
            if size_bytes <= self._max_broadcast_bytes:
                result = result.join(F.broadcast(lookup_df), column, "left")
            else:
                result = skewed_lookup_join(
                    result,
                    lookup_df,
                    column,
                    [] if like.isStreaming else find_hot_keys(like, column),
                )
        return result.select(*df.columns, *output_cols.values())

    def _inlined(self, column: str) -> Column:
        mapping = {
            entry.text_value: entry.value
            for entry in self._inline
            if entry.column_name == column
        }
        if not mapping:
            return F.lit(None).cast("double")
        return F.try_element_at(
            F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))),
            F.col(column),
        )
