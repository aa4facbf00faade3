"""Embedding whitening that avoids forming the covariance matrix, which would square the condition number.

The first pass sums the vectors. In the second, each task centres its rows and incrementally reduces them to the
R factor of a QR factorisation. The R factors are merged by tree reduction (TSQR), and only the final one is
collected: ``R.T @ R`` is n times the covariance, so ``bidiagonal`` computes the principal components from R alone.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import IntegralType

from loadbay.llm.bidiagonal import right_singular_vectors
from loadbay.llm.documents import column, limit_arrow_batch_size
from loadbay.runtime import Location, register_module_by_value

register_module_by_value(__name__)

_R_FACTOR_SCHEMA = "part int, vector array<double>"
_LONG_MAX = 2**63 - 1


@dataclass(frozen=True)
class CentringStats:
    """Vector count and per-dimension sums. Integer sums are exact."""

    n: int
    sums: tuple[int | float, ...]

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Subtract the mean from each row, integer part first to avoid losing precision on large offsets."""
        quotients, remainders = zip(
            *(divmod(Fraction(total), self.n) for total in self.sums)
        )
        return (
            matrix
            - np.array(quotients, matrix.dtype)
            - np.array([float(rem / self.n) for rem in remainders])
        )

    def deviations(self, matrix: np.ndarray) -> list[int | None]:
        """Return the exact sum of ``(n * x - sums) ** 2`` per integer row, or None if it overflows a long."""
        quotients, remainders = (
            np.array(part, object)
            for part in zip(*(divmod(total, self.n) for total in self.sums))
        )
        abs_bound = max(-int(matrix.min()), int(matrix.max())) + max(
            map(abs, quotients)
        )
        exact_dtype = (
            np.int64
            if len(quotients) * abs_bound * max(abs_bound, self.n) <= _LONG_MAX
            else object
        )
        shifted = matrix.astype(exact_dtype) - quotients.astype(exact_dtype)
        squares = (shifted * shifted).sum(axis=1).astype(object)
        cross_terms = (shifted @ remainders.astype(exact_dtype)).astype(object)
        totals = (
            self.n**2 * squares - 2 * self.n * cross_terms + remainders @ remainders
        )
        return [total if total <= _LONG_MAX else None for total in totals]


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    ``directions`` holds unit column vectors ordered by descending ``variances``. ``total_variance`` is the
    variance summed over all input dimensions.
    """

    centre: CentringStats
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def load(cls, spark: SparkSession, path: Location) -> WhiteningModel:
        """Load a model written by ``save``, with no loss of precision."""
        table = spark.read.parquet(str(path)).toArrow().sort_by("dimension")
        metadata = json.loads(table["figures"][0].as_py())
        directions, _ = _to_matrix(
            table["directions"][1:].combine_chunks(), len(metadata["variances"])
        )
        stats = CentringStats(metadata["n"], tuple(metadata["sums"]))
        return cls(
            stats,
            directions,
            np.array(metadata["variances"]),
            metadata["total_variance"],
        )

    def save(self, spark: SparkSession, path: Location) -> None:
        """Save the model to a new directory, so later vectors and queries can be whitened into the same space.

        Writes one metadata row, then one row per dimension. The metadata is JSON, whose integers are unbounded.
        """
        metadata = {
            **vars(self.centre),
            "variances": self.variances.tolist(),
            "total_variance": self.total_variance,
        }
        rows = _to_list_array(self.directions)
        columns = {
            "dimension": np.arange(-1, len(rows)),
            "figures": [json.dumps(metadata), *[None] * len(rows)],
            "directions": pa.concat_arrays([pa.nulls(1, rows.type), rows]),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(str(path))

    def project(self, spark: SparkSession, vector: Column) -> Column:
        """Return a struct of the ``whitened`` coordinates and the ``deviation`` (see ``CentringStats.deviations``).

        Both are null if the vector is null or has a null or non-finite component. The deviation is also null unless
        both the training data and the vector are integers. Vectors are zero-padded or truncated to the fitted width.
        """
        limit_arrow_batch_size(spark)
        projection_bc = spark.sparkContext.broadcast(
            self.directions / np.sqrt(self.variances)
        )
        stats = self.centre
        is_integral = all(isinstance(total, int) for total in self.centre.sums)

        @arrow_udf("struct<whitened: array<double>, deviation: long>")
        def whiten(vectors: pa.Array) -> pa.Array:
            matrix, valid_mask = _to_matrix(vectors, len(stats.sums))
            whitened = np.zeros((len(matrix), 0))
            deviations = [None] * len(matrix)
            if matrix.size:
                whitened = stats.centred(matrix) @ projection_bc.value
                deviations = (
                    stats.deviations(matrix)
                    if is_integral and matrix.dtype == np.int64
                    else deviations
                )
            indices = pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask)
            fields = [
                _to_list_array(whitened).take(indices),
                pa.array(deviations, pa.int64()).take(indices),
            ]
            return pa.StructArray.from_arrays(fields, ["whitened", "deviation"])

        # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
        return whiten.asNondeterministic()(vector)

    def whitened(
        self,
        df: DataFrame,
        vector_column: str = "vector",
        output_column: str = "whitened",
    ) -> DataFrame:
        """Add or replace ``output_column`` with the whitened vector, or null if the vector is invalid."""
        return df.withColumn(
            output_column,
            self.project(df.sparkSession, column(vector_column))["whitened"],
        )


def fit_whitening(
    df: DataFrame,
    n_components: int | None = None,
    vector_column: str = "vector",
    fan_in: int = 16,
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components (all by default), using population variances.

    Zero-variance components cannot be whitened and are dropped, so an empty table, a single row or identical rows
    yield none. Components of equal variance form an arbitrary orthogonal basis. Each component's largest-magnitude
    entry is positive. Vectors that are null or contain a null or non-finite value are skipped. Shorter vectors are
    zero-padded, duplicate rows are all counted, and other columns are ignored. A task holds one batch of rows or
    ``fan_in`` R factors, whose size depends only on the vector width.
    """
    if fan_in < 2 or (n_components is not None and n_components < 1):
        raise ValueError(
            "at least one component is needed, and triangles are merged at least two at a time"
        )
    vectors = df.select(column(vector_column).alias("vector"))
    stats = _compute_centring_stats(vectors)
    width = len(stats.sums)
    if not width:
        return WhiteningModel(stats, np.zeros((0, 0)), np.zeros(0), 0.0)
    singular_values, directions = right_singular_vectors(
        _compute_r_factor(vectors, stats, fan_in), n_components or width
    )
    rank = np.count_nonzero(
        singular_values
        > singular_values[0] * np.finfo(float).eps * 10 * max(width, math.sqrt(stats.n))
    )
    directions = directions[:, :rank]
    signs = np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])]
    )
    variances = singular_values**2 / stats.n
    return WhiteningModel(
        stats, directions * signs, variances[: len(signs)], float(variances.sum())
    )


def identity_error(
    df: DataFrame, vector_column: str = "whitened", fan_in: int = 16
) -> float:
    """Return the maximum absolute difference between the covariance and identity matrices; 0 for no dimensions."""
    vectors = df.select(column(vector_column).alias("vector"))
    stats = _compute_centring_stats(vectors)
    if not stats.sums:
        return 0.0
    r_factor = _compute_r_factor(vectors, stats, fan_in)
    return float(np.abs(r_factor.T @ r_factor / stats.n - np.eye(len(r_factor))).max())


def _compute_centring_stats(vectors: DataFrame) -> CentringStats:
    """Count and sum the valid vectors. Each task emits a partial sum per dimension, and its count as dimension -1."""
    limit_arrow_batch_size(vectors.sparkSession)
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1, object)
        for batch in batches:
            matrix, _ = _to_matrix(batch["vector"])
            # Sum the high and low 32 bits separately to avoid overflow.
            parts = (
                [(matrix >> 32, 2**32), (matrix & 0xFFFFFFFF, 1)]
                if is_integral
                else [(matrix, 1)]
            )
            sums = sum(part.sum(axis=0).astype(object) * scale for part, scale in parts)
            totals = np.append(
                totals, np.zeros(max(len(sums) + 1 - len(totals), 0), object)
            )
            totals[: len(sums) + 1] += np.array([len(matrix), *sums], object)
        totals_array = (
            pa.array(map(Decimal, totals), pa.decimal128(38))
            if is_integral
            else pa.array(totals.astype(float))
        )
        yield pa.record_batch(
            {"dimension": np.arange(len(totals)) - 1, "total": totals_array}
        )

    partial_sums = vectors.mapInArrow(
        sum_partition,
        f"dimension long, total {'decimal(38, 0)' if is_integral else 'double'}",
    )
    n, *sums = [
        total
        for _, total in sorted(partial_sums.groupBy("dimension").sum("total").collect())
    ] or [0]
    return CentringStats(int(n), tuple(map(int if is_integral else float, sums)))


def _compute_r_factor(
    vectors: DataFrame, stats: CentringStats, fan_in: int
) -> np.ndarray:
    """Compute the square R factor of the centred vectors by tree reduction."""
    width = len(stats.sums)

    def reduce_blocks(
        partition_id: pa.Scalar, blocks: Iterable[np.ndarray]
    ) -> pa.RecordBatch:
        r_factor = np.zeros((width, width))
        for block in blocks:
            r_factor = np.linalg.qr(np.vstack([r_factor, block]), mode="r")
        return pa.record_batch(
            {"part": pa.repeat(partition_id, width), "vector": _to_list_array(r_factor)}
        )

    def factorise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
        yield reduce_blocks(
            partition_id,
            (stats.centred(_to_matrix(batch["vector"], width)[0]) for batch in batches),
        )

    def merge_r_factors(group: pa.Table) -> pa.Table:
        return pa.table(
            reduce_blocks(
                group["part"][0],
                [_to_matrix(group["vector"].combine_chunks(), width)[0]],
            )
        )

    n_partitions = vectors.rdd.getNumPartitions()
    r_factors = vectors.mapInArrow(factorise_partition, _R_FACTOR_SCHEMA)
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / fan_in)
        grouped = r_factors.withColumn("part", col("part") % n_partitions).groupBy(
            "part"
        )
        r_factors = grouped.applyInArrow(merge_r_factors, _R_FACTOR_SCHEMA)
    return np.linalg.qr(
        _to_matrix(r_factors.toArrow()["vector"].combine_chunks(), width)[0], mode="r"
    )


def _to_matrix(
    vectors: pa.Array, width: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the valid vectors and a validity mask. ``width`` defaults to the longest valid vector."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    values = vectors.flatten().cast(
        pa.int64() if pa.types.is_integer(vectors.type.value_type) else pa.float64()
    )
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False, writable=True)
    valid_mask[
        row_indices[
            ~pc.is_finite(values).fill_null(False).to_numpy(zero_copy_only=False)
        ]
    ] = False
    values = values.fill_null(0).to_numpy()[valid_mask[row_indices]]
    lengths = lengths[valid_mask]
    matrix = np.zeros(
        (len(lengths), max(lengths.max(initial=0), width or 0)), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width], valid_mask


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
