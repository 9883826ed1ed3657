"""Exact top-k inner-product search by no-random-access (NRA) aggregation (Fagin, Lotem and Naor, 2003).

A block of candidates is indexed as one list per dimension, sorted by descending magnitude, and all lists
are scanned to an increasing depth. The next entry of a list bounds all of its unread values, which gives
each score a lower and an upper bound. A candidate is pruned for a query as soon as its upper bound falls
below the query's k-th lower bound, and later entries update only the remaining pairs. A query terminates
once exactly k candidates remain, and exact scores are computed only for those.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.execution import checkpoint
from holdfast.llm.vectors import (
    select_exact_dtype,
    is_complete,
    max_abs_value,
    to_matrix,
)
from holdfast.llm.words import to_binary_array, lengths_to_offsets
from holdfast.llm.workers import ship_library

BLOCK_COMPONENTS = 2**22
PAIRS_PER_PRODUCT = 2**21
COMPONENTS_PER_UPDATE = 2**18
# Bounds are first checked at the depth where the summed magnitudes drop to this fraction of those at rank k.
FIRST_CHECK_FRACTION = 1 / 16
# Vectors with a larger component are searched separately, so that the rest can still use a fast dtype.
MAX_REGULAR_MAGNITUDE = 2**20
MAX_SCORE = 2**63 - 1
RESULT_SCHEMA = pa.schema(dict.fromkeys(["query_id", "id", "score"], pa.int64()))


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    exclude_own: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    query_block: int | None = None,
    candidate_block: int | None = None,
) -> DataFrame:
    """Return ``(query_id, rank, id, score)`` for up to k candidates per query with the highest inner product.

    Vectors are integer-valued arrays of any magnitude, as produced by ``quantise``, and shorter ones are
    zero-padded. Ties are broken by the smaller id. Rows with a null id, vector or component are dropped,
    and duplicate ids are deduplicated by keeping the greatest vector. With ``exclude_own``, a query never
    matches its own id. The result is empty if either input is. Other columns are ignored, whatever their
    names. An error is raised if a returned score overflows 64 bits.

    Both inputs are hash-partitioned by id into blocks of about ``query_block`` and ``candidate_block`` rows
    (by default ``BLOCK_COMPONENTS`` components), so duplicate vectors do not cause skew. Each task searches
    one pair of blocks and emits k rows per query, and a ranking window merges the partial results. Each
    vector is replicated once per block of the other input.
    """
    spark = queries.sparkSession
    ship_library(spark)
    queries, candidates = (
        _prepare_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    n_query_blocks = _count_blocks(queries, query_block)
    min_candidate_blocks = spark.sparkContext.defaultParallelism // n_query_blocks
    n_candidate_blocks = max(
        _count_blocks(candidates, candidate_block), min_candidate_blocks
    )
    n_partitions = min(n_query_blocks * n_candidate_blocks, 2**17)

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        block_id = (
            F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias(block_col)
        )
        replicated_df = df.select(
            "*",
            block_id,
            F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))).alias(
                other_block_col
            ),
        )
        return replicated_df.repartition(n_partitions, "row", "column").groupBy(
            "row", "column"
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        matches = _search_tile(query_table, candidate_table, k + exclude_own)
        return (
            matches.filter(pc.field("id") != pc.field("query_id"))
            if exclude_own
            else matches
        )

    tiles = group_by_tile(
        queries, "row", n_query_blocks, "column", n_candidate_blocks
    ).cogroup(
        group_by_tile(candidates, "column", n_candidate_blocks, "row", n_query_blocks)
    )
    matches_df = tiles.applyInArrow(search_tile, "query_id long, id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked_df = matches_df.withColumn("rank", rank).where(F.col("rank") <= k)
    overflow_error = F.raise_error(
        F.format_string(
            "The score of %d for %d does not fit into 64 bits.", "id", "query_id"
        )
    )
    score = F.when(F.abs("score") < MAX_SCORE, F.col("score")).otherwise(overflow_error)
    return ranked_df.select(
        "query_id", "rank", F.col("id").alias(id_col), score.alias("score")
    )


class SortedLists:
    """Per-dimension sorted lists for a block of candidates, scanned in steps shared by all queries.

    Step ``s`` scans up to ``depths[s]``. ``steps[row, dim]`` is the step that reads an entry, and
    ``limits[s, dim]`` is the largest magnitude still unread after step ``s``. The candidates' dtype must
    represent every bound exactly and match the queries' dtype.
    """

    def __init__(self, candidates: np.ndarray, k: int):
        self.values = candidates
        self.k = k
        n = len(candidates)
        sort_order = np.argsort(-np.abs(candidates), axis=0, kind="stable")
        magnitudes = np.vstack(
            [
                np.abs(np.take_along_axis(candidates, sort_order, axis=0)),
                candidates[:1] * 0,
            ]
        )
        magnitude_sums = magnitudes.sum(axis=1).astype(float)
        self.depths = [
            int(
                np.argmax(
                    magnitude_sums <= FIRST_CHECK_FRACTION * magnitude_sums[k - 1]
                )
            )
        ]
        while magnitude_sums[self.depths[-1]]:
            self.depths.append(n - (n - self.depths[-1]) // 2)
        self.limits = magnitudes[self.depths]
        self.steps = np.empty(candidates.shape, np.uint8)
        np.put_along_axis(
            self.steps,
            sort_order,
            np.searchsorted(self.depths, np.arange(n), "right")[:, None],
            axis=0,
        )
        self._first_read = (candidates * (self.steps == 0)).T.copy()
        self._first_unread = (self.limits[0] * (self.steps > 0)).T.copy()

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of each query's top k candidates, in block order, and its stopping depth.

        Ties are broken by the lower row index.
        """
        top_rows = np.zeros((len(queries), self.k), np.int64)
        stop_depths = np.zeros(len(queries), np.int64)
        batch_size = max(1, PAIRS_PER_PRODUCT // len(self.values))
        for start in range(0, len(queries), batch_size):
            query_idx, row_idx, partial_scores, slack = self.first_contenders(
                queries[start : start + batch_size]
            )
            query_idx += start
            for step, depth in enumerate(self.depths):
                if step:
                    score_deltas, slack = self._read_on(
                        queries, query_idx, row_idx, step
                    )
                    partial_scores = partial_scores + score_deltas
                is_viable = self._can_qualify(
                    query_idx, row_idx, partial_scores - slack, partial_scores + slack
                )
                is_done = (
                    np.bincount(query_idx - start, is_viable)[query_idx - start]
                    == self.k
                )
                done_idx = query_idx[is_viable & is_done][:: self.k]
                top_rows[done_idx], stop_depths[done_idx] = (
                    row_idx[is_viable & is_done].reshape(-1, self.k),
                    depth,
                )
                query_idx, row_idx, partial_scores = (
                    array[is_viable & ~is_done]
                    for array in (query_idx, row_idx, partial_scores)
                )
                if not len(query_idx):
                    break
        return top_rows, stop_depths

    def first_contenders(self, queries: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the (query, row) pairs left after the first step, the only step that evaluates every pair.

        Each pair comes with its partial score and its slack, the most that unread entries can add or subtract.
        """
        partial_scores = queries @ self._first_read
        slack = np.abs(queries) @ self._first_unread
        lower = partial_scores - slack
        lower.partition(-self.k, axis=1)
        pair_idx = np.flatnonzero(partial_scores + slack >= lower[:, -self.k, None])
        return (
            *np.divmod(pair_idx, len(self.values)),
            partial_scores.ravel()[pair_idx],
            slack.ravel()[pair_idx],
        )

    def _read_on(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray, step: int
    ) -> np.ndarray:
        """Return each pair's score increment from the entries read in ``step``, and its remaining slack."""
        updates = np.empty((2, len(row_idx)), self.values.dtype)
        batch_size = max(1, COMPONENTS_PER_UPDATE // self.values.shape[1])
        for start in range(0, len(row_idx), batch_size):
            batch = slice(start, start + batch_size)
            weights = queries[query_idx[batch]]
            steps = self.steps[row_idx[batch]]
            updates[0, batch] = (
                weights * self.values[row_idx[batch]] * (steps == step)
            ).sum(axis=1)
            updates[1, batch] = (np.abs(weights) * (steps > step)) @ self.limits[step]
        return updates

    def _can_qualify(
        self,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
    ) -> np.ndarray:
        """Flag the pairs that can still reach their query's k-th lower bound. Pairs must be sorted by query and row."""
        order = np.argsort(-lower, kind="stable")
        order = order[np.argsort(query_idx[order], kind="stable")]
        kth_idx = order[np.searchsorted(query_idx, query_idx) + self.k - 1]
        return (upper > lower[kth_idx]) | (
            (upper == lower[kth_idx]) & (row_idx <= row_idx[kth_idx])
        )


def search_no_random_access(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``SortedLists.search`` with the fastest dtype that is exact for these vectors."""
    dtype = select_exact_dtype(_score_upper_bound(queries, candidates))
    return SortedLists(candidates.astype(dtype), k).search(queries.astype(dtype))


def _score_upper_bound(queries: np.ndarray, candidates: np.ndarray) -> int:
    return (
        queries.shape[1]
        * max(max_abs_value(queries), 1)
        * max(max_abs_value(candidates), 1)
    )


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    valid_df = vectors_df.where(F.col("id").isNotNull() & is_complete("vector"))
    return checkpoint(valid_df.groupBy("id").agg(F.max("vector").alias("vector")))


def _count_blocks(df: DataFrame, block_size: int | None) -> int:
    n_rows, width = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(
        1,
        math.ceil(n_rows / (block_size or math.ceil(BLOCK_COMPONENTS / (width or 1)))),
    )


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    """Return a superset of each query's top k. Scores that overflow 64 bits are clipped to +/- ``MAX_SCORE``."""
    if not (query_table.num_rows and candidate_table.num_rows):
        return RESULT_SCHEMA.empty_table()
    candidate_table = _limit_duplicate_vectors(candidate_table.sort_by("id"), k)
    width = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (query_table, candidate_table)
        ),
    )
    results = []
    for (query_ids, queries), (ids, candidates) in product(
        _split_by_magnitude(query_table, width),
        _split_by_magnitude(candidate_table, width),
    ):
        top_rows, _ = search_no_random_access(
            queries, candidates, min(k, len(candidates))
        )
        queries = queries.astype(
            np.int64 if _score_upper_bound(queries, candidates) < MAX_SCORE else object
        )
        for row_idx in top_rows.T:
            scores = np.clip(
                (queries * candidates[row_idx]).sum(axis=1), -MAX_SCORE, MAX_SCORE
            )
            results.append(
                pa.table(
                    [query_ids, ids[row_idx], scores.astype(np.int64)],
                    schema=RESULT_SCHEMA,
                )
            )
    return pa.concat_tables(results)


def _limit_duplicate_vectors(table: pa.Table, k: int) -> pa.Table:
    """Keep the first k copies of each vector. Duplicates tie for every query, so later ones cannot reach the top k."""
    values = pc.list_flatten(table["vector"]).to_numpy()
    offsets = (
        lengths_to_offsets(pc.list_value_length(table["vector"]).to_numpy())
        * values.itemsize
    )
    vector_codes = (
        to_binary_array(values.view(np.uint8), offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.argsort(vector_codes, kind="stable")
    duplicate_rank = np.arange(len(order)) - np.searchsorted(
        vector_codes[order], vector_codes[order]
    )
    return table.take(np.sort(order[duplicate_rank < k]))


def _split_by_magnitude(
    table: pa.Table, width: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split the rows into regular and large-magnitude ``(ids, vectors)`` groups, omitting empty groups."""
    ids = table["id"].to_numpy()
    matrix = to_matrix(table["vector"], width)
    is_large = np.abs(matrix).max(axis=1) > MAX_REGULAR_MAGNITUDE
    return [(ids[mask], matrix[mask]) for mask in (~is_large, is_large) if mask.any()]
