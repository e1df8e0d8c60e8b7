"""Exact top-k inner product search using vector-approximation files (VA-files).

Each vector component is quantized to one of a few dozen cells per dimension. The cell boundaries
bound the component, and therefore bound the vector's score against any query (Weber et al.,
"A quantitative analysis and performance study for similarity-search methods in high-dimensional
spaces", 1998).

Vectors are stored in pages, with cell indices and exact values in separate columns. The filter
phase scans only the cell indices to find each query's pruning threshold (``floor``), its k-th
highest lower bound. The refine phase reads only the pages that can reach that threshold, scoring
exact vectors by descending upper bound until no remaining candidate can enter the top k.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from twofold.functions.columns import column
from twofold.llm.batches import list_array
from twofold.llm.frames import working_tables
from twofold.operators.ordering import top_per_group
from twofold.operators.skew import salted_join
from twofold.runtime import materialize_parquet

_APPROXIMATION_COLUMNS = ("page", "ids", "borders", "cells")
_BOUNDS_PER_BATCH = 1 << 21

# Upper limits on the squared norm that guarantee inner products cannot overflow.
_MAX_SQUARED_LENGTH = {"bigint": 2.0**62, "double": 1e300}


@dataclass(frozen=True)
class ApproximationFile:
    """A materialized, paged vector index that can be reused across searches.

    Attributes:
        pages: one row per page, with its ``ids``, cell ``borders``, ``cells`` and ``exact`` vectors.
        number_type: ``bigint`` for integer vectors, whose scores are exact integers; otherwise ``double``.
    """

    pages: DataFrame
    n_pages: int
    number_type: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        *,
        bits: int = 6,
        page_values: int = 1 << 19,
    ) -> ApproximationFile:
        """Build the index, using ``2 ** bits`` equal-frequency cells per page and dimension.

        Ids must be integers. Rows are skipped if their id or vector is null, or if the vector has
        a null or non-finite component or a norm large enough for scores to overflow. Vectors with
        fewer dimensions are zero-padded. Each page holds about ``page_values`` components.
        """
        if not 1 <= bits <= 8:
            raise ValueError(f"A cell number has 1 to 8 bits, but got {bits}.")
        number_type = _infer_numeric_type(vectors, vector_column)
        valid_vectors = _filter_valid_vectors(
            vectors, id_column, vector_column, number_type
        )
        n_rows, n_dimensions = valid_vectors.agg(
            count("*"), F.max(size("vector"))
        ).first()
        n_pages = max(math.ceil(n_rows * (n_dimensions or 1) / page_values), 1)
        pages = valid_vectors.repartition(n_pages).mapInArrow(
            partial(_build_pages, bits=bits),
            "page int, ids binary, borders binary, cells binary, exact binary",
        )
        return cls(materialize_parquet(pages), n_pages, number_type)

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        *,
        skip_own_id: bool = True,
        queries_per_block: int = 1024,
    ) -> DataFrame:
        """Return up to ``k`` highest-scoring matches per query as ``query_id, rank, <id_column>, score``.

        Ranks start at 1, with ties broken by ascending id. ``skip_own_id`` excludes all rows with
        the query's id. Duplicate indexed rows are ranked separately, while duplicate queries are
        deduplicated. Invalid queries are skipped under the same rules as indexed rows.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, but got {k}.")
        if (self.number_type, _infer_numeric_type(queries, vector_column)) == (
            "bigint",
            "double",
        ):
            raise ValueError("Integer vectors must be searched with integer queries.")
        valid_queries = _filter_valid_vectors(
            queries, id_column, vector_column, self.number_type
        )
        valid_queries = valid_queries.select(
            struct("id", xxhash64("vector").alias("version")).alias("query"), "vector"
        ).distinct()

        with working_tables(queries.sparkSession) as persist_result:
            valid_queries = materialize_parquet(valid_queries)
            n_queries = lit(valid_queries.count())
            query_pages = valid_queries.withColumn(
                "page", explode(sequence(lit(0), lit(self.n_pages - 1)))
            )
            page_bounds = _apply_to_page_blocks(
                self.pages.select(*_APPROXIMATION_COLUMNS, n_queries.alias("n_visits")),
                query_pages.withColumn("n_visits", n_queries),
                queries_per_block,
                lambda page, block: _scan_page(page, block, k, skip_own_id),
                "page int, ceiling double, floors array<double>",
            )
            candidate_pages = materialize_parquet(
                _select_candidate_pages(materialize_parquet(page_bounds), k).join(
                    valid_queries, "query"
                )
            )
            query_counts = materialize_parquet(
                candidate_pages.groupBy("page").agg(count("*").alias("n_visits"))
            )
            page_results = _apply_to_page_blocks(
                self.pages.join(query_counts, "page"),
                salted_join(candidate_pages, query_counts, "page", "n_visits"),
                queries_per_block,
                lambda page, block: _refine_page(page, block, k, skip_own_id),
                f"id bigint, score {self.number_type}",
            )
            top_k = persist_result(
                top_per_group(page_results, ["query"], [desc("score"), col("id")], k)
            )
        return top_k.select("query.id", "position", "id", "score").toDF(
            "query_id", "rank", id_column, "score"
        )


def _infer_numeric_type(df: DataFrame, vector_column: str) -> str:
    return (
        "bigint"
        if isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        else "double"
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, number_type: str
) -> DataFrame:
    rows = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).cast(f"array<{number_type}>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.where(
        col("id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH[number_type])
    )


def _apply_to_page_blocks(
    pages: DataFrame,
    query_pages: DataFrame,
    queries_per_block: int,
    kernel: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
    result_ddl: str,
) -> DataFrame:
    """Split each page's ``n_visits`` queries into blocks and apply ``kernel`` to every (page, block) pair."""
    n_blocks = greatest(ceil(col("n_visits") / queries_per_block), lit(1))
    replicated_pages = pages.withColumn(
        "block", explode(sequence(lit(0), n_blocks - 1))
    )
    query_blocks = query_pages.withColumn("block", pmod(xxhash64("query"), n_blocks))
    schema = StructType.fromDDL(
        f"query struct<id bigint, version bigint>, {result_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(page: pa.Table, block: pa.Table) -> pa.Table:
        batches = kernel(page, block) if len(page) and len(block) else ()
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in batches], arrow_schema
        )

    # Re-alias the columns to avoid ambiguous references when both sides share lineage.
    sides = (
        side.toDF(*side.columns).groupBy("page", "block")
        for side in (replicated_pages, query_blocks)
    )
    return next(sides).cogroup(next(sides)).applyInArrow(apply_kernel, schema)


def _select_candidate_pages(page_bounds: DataFrame, k: int) -> DataFrame:
    """Return the (query, page) pairs whose highest upper bound reaches the query's threshold, ``floor``."""
    lower_bounds = page_bounds.select("query", explode("floors").alias("floor"))
    thresholds = top_per_group(lower_bounds, ["query"], [desc("floor")], k).where(
        col("position") == k
    )
    query_pages = page_bounds.join(thresholds, "query", "left").withColumn(
        "floor", coalesce("floor", lit(-math.inf))
    )
    return query_pages.where(col("ceiling") >= col("floor")).select(
        "query", "page", "floor"
    )


def _build_pages(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(filter(len, batches))):
        return
    rows = pa.concat_batches(batches)
    vectors = _to_matrix(rows["vector"])
    quantile_indices = (
        np.linspace(0, len(vectors) - 1, (1 << bits) + 1).round().astype(int)
    )
    boundaries = np.sort(vectors, axis=0)[quantile_indices]
    cells = np.zeros(vectors.shape, np.uint8)
    for dimension in range(vectors.shape[1]):
        cells[:, dimension] = np.searchsorted(
            boundaries[1:-1, dimension], vectors[:, dimension]
        )
    arrays = {
        "ids": rows["id"].to_numpy(),
        "borders": boundaries,
        "cells": cells,
        "exact": vectors,
    }
    page_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    yield pa.record_batch(
        {
            "page": page_id,
            **{name: [_serialize_array(array)] for name, array in arrays.items()},
        }
    )


def _iter_score_bounds(
    page: pa.Table, block: pa.Table, skip_own_id: bool
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch of queries with its vectors and its lower and upper score bounds against the page."""
    ids, boundaries, cells = (
        _deserialize_array(page, name) for name in ("ids", "borders", "cells")
    )
    n_dimensions = cells.shape[1]
    low, high = (
        np.take_along_axis(edges.astype(float), cells, axis=0)
        for edges in (boundaries[:-1], boundaries[1:])
    )
    # Widen the cells by more than the worst-case floating-point error of a sum of this length.
    tolerance = (
        4 * (n_dimensions + 2) * np.finfo(float).eps * (np.abs(low) + np.abs(high))
    )
    centres = (low + high) / 2
    radii = (high - low) / 2 + tolerance

    for batch in block.combine_chunks().to_batches(_BOUNDS_PER_BATCH // len(ids) + 1):
        query_vectors = _to_matrix(batch["vector"], n_dimensions)
        estimates = query_vectors.astype(float) @ centres.T
        margins = np.abs(query_vectors.astype(float)) @ radii.T
        if skip_own_id:
            estimates[batch["query"].field("id").to_numpy()[:, None] == ids] = -np.inf
        yield batch, query_vectors, estimates - margins, estimates + margins


def _scan_page(
    page: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each query's highest upper bound and top-k lower bounds on this page."""
    for batch, _, lower_bounds, upper_bounds in _iter_score_bounds(
        page, block, skip_own_id
    ):
        n_top = min(k, lower_bounds.shape[1])
        top_lower_bounds = np.partition(lower_bounds, -n_top, axis=1)[:, -n_top:]
        yield pa.record_batch(
            {
                "query": batch["query"],
                "page": batch["page"],
                "ceiling": upper_bounds.max(axis=1),
                "floors": list_array(
                    top_lower_bounds.ravel(), np.full(len(batch), n_top)
                ),
            }
        )


def _refine_page(
    page: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k exact scores on this page, skipping vectors that cannot reach its threshold."""
    ids = _deserialize_array(page, "ids")
    vectors = _deserialize_array(page, "exact")
    for batch, query_vectors, _, upper_bounds in _iter_score_bounds(
        page, block, skip_own_id
    ):
        thresholds = batch["floor"].to_numpy()
        top_indices, scores = zip(
            *(
                top_k_with_early_stopping(vectors, ids, *args, k)
                for args in zip(query_vectors, upper_bounds, thresholds)
            )
        )
        query_indices = np.repeat(np.arange(len(batch)), list(map(len, top_indices)))
        yield pa.record_batch(
            {
                "query": batch["query"].take(query_indices),
                "id": ids[np.concatenate(top_indices)],
                "score": np.concatenate(scores),
            }
        )


def top_k_with_early_stopping(
    vectors: np.ndarray,
    ids: np.ndarray,
    query: np.ndarray,
    upper_bounds: np.ndarray,
    threshold: float,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k row indices and scores, scoring rows by descending upper bound in batches of doubling size."""
    candidates = np.flatnonzero((upper_bounds >= threshold) & (upper_bounds > -np.inf))
    candidates = candidates[np.argsort(-upper_bounds[candidates])]
    top_indices = candidates[:0]
    scores = np.zeros(0, vectors.dtype)
    step = k
    while len(candidates) and (
        len(top_indices) < k or upper_bounds[candidates[0]] >= scores[-1]
    ):
        top_indices = np.append(top_indices, candidates[:step])
        scores = np.append(scores, (vectors[candidates[:step]] * query).sum(axis=1))
        order = np.lexsort((ids[top_indices], -scores))[:k]
        top_indices = top_indices[order]
        scores = scores[order]
        candidates = candidates[step:]
        step = 2 * step
    return top_indices, scores


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``width`` (default: the maximum length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def _deserialize_array(page: pa.Table, name: str) -> np.ndarray:
    return np.load(io.BytesIO(page[name][0].as_py()))
