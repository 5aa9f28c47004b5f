"""Embedding whitening with shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, 2020).

Forming a covariance matrix squares the condition number, so its eigenvectors lose the low-variance directions. This
module orthogonalizes the centered rows instead. Each pass over the table applies the triangular factors computed so
far, aggregates the Gram matrix of the result, and takes its Cholesky factor. The product of the factors is the R of a
QR decomposition, whose singular vectors are the principal components. Input vectors are never shuffled or collected.
"""

import io
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.llm.documents import Batches
from threadtone.storage import files

# Caps the square matrices that the driver collects and sends to executors at 32 MB.
MAX_DIMENSIONS = 2048

_UNIT_ROUNDOFF = np.finfo(float).eps / 2
_MAX_PASSES = 4
# Once the Gram matrix is this close to the identity, one more factor gives orthogonality to working precision.
_ORTHOGONALITY_TOLERANCE = 0.1


def is_finite(vector: Column) -> Column:
    """Check that a vector is not null and contains no null, NaN or infinite elements."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(-1, dimensions)
    )


def _total(
    vectors: DataFrame, dimensions: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``block_fn`` to each block of finite vectors and sum the matrices, pre-aggregating within each task."""

    def sum_partition(batches: Batches) -> Batches:
        blocks = (_to_matrix(batch[0], dimensions) for batch in batches)
        partial_sum = sum(
            block_fn(block[np.isfinite(block).all(axis=1)]) for block in blocks
        )
        if np.ndim(partial_sum):
            yield pa.record_batch(
                [*np.indices(partial_sum.shape).reshape(2, -1), partial_sum.ravel()],
                ["i", "j", "value"],
            )

    entries = (
        vectors.mapInArrow(sum_partition, "i BIGINT, j BIGINT, value DOUBLE")
        .groupBy("i", "j")
        .sum("value")
        .toArrow()
    )
    row_idx, col_idx, values = (column.to_numpy() for column in entries.columns)
    total = np.zeros((row_idx.max() + 1, col_idx.max() + 1))
    total[row_idx, col_idx] = values
    return total


def _solve_triangular(block: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve ``X @ factor = block`` by substitution, where ``factor`` is upper triangular."""
    solution = np.empty(block.shape, order="F")
    for j in range(len(factor)):
        solution[:, j] = (block[:, j] - solution[:, :j] @ factor[:j, j]) / factor[j, j]
    return solution


def _compute_gram_matrix(
    vectors: DataFrame, mean: np.ndarray, factors: Sequence[np.ndarray]
) -> np.ndarray:
    def compute_block_gram(block: np.ndarray) -> np.ndarray:
        orthogonalized = reduce(_solve_triangular, factors, _subtract_mean(block, mean))
        return orthogonalized.T @ orthogonalized

    return _total(vectors, mean.shape[1], compute_block_gram)


def _subtract_mean(block: np.ndarray, mean: np.ndarray) -> np.ndarray:
    return reduce(np.subtract, mean, block)


def _shifted_cholesky(gram: np.ndarray, num_rows: int, must_shift: bool) -> np.ndarray:
    """Return the upper Cholesky factor, shifting the diagonal if rounding could have made the matrix indefinite."""
    size, (min_eigenvalue, *_, max_eigenvalue) = len(gram), np.linalg.eigvalsh(
        gram
    ).repeat(2)
    shift = 11 * size * (np.sqrt(num_rows) + size + 1) * _UNIT_ROUNDOFF * max_eigenvalue
    if must_shift or min_eigenvalue < shift:
        gram = gram + (shift - min(min_eigenvalue, 0)) * np.eye(size)
    return np.linalg.cholesky(gram, upper=True)


def _compute_r_factor(
    vectors: DataFrame, mean: np.ndarray, num_rows: int
) -> np.ndarray:
    """Compute the R factor of the centered rows.

    Linearly dependent columns never become orthogonal; each pass shrinks their part of R instead.
    """
    factors = []
    for _ in range(_MAX_PASSES):
        gram = _compute_gram_matrix(vectors, mean, factors)
        if not gram.any():
            return gram
        factors.append(_shifted_cholesky(gram, num_rows, must_shift=not factors))
        if (
            len(factors) > 1
            and np.linalg.norm(gram - np.eye(len(gram))) < _ORTHOGONALITY_TOLERANCE
        ):
            break
    return reduce(np.matmul, reversed(factors))


@dataclass(frozen=True)
class Whitening:
    """Whitening model fitted on ``rows`` vectors, with unit ``components`` (one per row) by descending ``variances``.

    The two rows of ``mean`` sum to the mean. The second holds the rounding error of the first, so that vectors far
    from the origin are centered as accurately as those near it.
    """

    rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, column: str = "embedding", components: int | None = None
    ) -> "Whitening":
        """Fit the top ``components`` (all by default) on the valid vectors, using population variances.

        A vector is valid if it passes :func:`is_finite` and has the most common nonzero length; ties go to the longer
        length. Duplicate rows all count, and other columns are ignored. Zero-variance directions are dropped, so an
        empty table or identical vectors yield no components. Each component's largest-magnitude entry is positive.
        Components of equal variance form an arbitrary orthogonal basis of their subspace.
        """
        vectors = df.select(F.col(column).alias("vector"))
        length_counts = (
            vectors.where(is_finite(F.col("vector")))
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        dimensions, num_rows = length_counts.where("length > 0").orderBy(
            F.desc("count"), F.desc("length")
        ).first() or (0, 0)
        if dimensions > MAX_DIMENSIONS:
            raise ValueError(f"vectors may have at most {MAX_DIMENSIONS} dimensions")
        if not num_rows:
            return cls(0, np.zeros((2, 0)), np.zeros((0, 0)), np.zeros(0), 0.0)

        vectors, mean = vectors.where(F.size("vector") == dimensions), np.zeros(
            (0, dimensions)
        )
        for _ in range(2):
            sums = _total(
                vectors,
                dimensions,
                lambda block: _subtract_mean(block, mean).sum(axis=0, keepdims=True),
            )
            mean = np.vstack([mean, sums / num_rows])
        _, singular_values, vt = np.linalg.svd(
            _compute_r_factor(vectors, mean, num_rows)
        )
        top_idx = np.flatnonzero(
            singular_values > singular_values[0] * 64 * dimensions * _UNIT_ROUNDOFF
        )[:components]
        signs = np.sign(vt[top_idx, np.abs(vt[top_idx]).argmax(axis=1)])
        variances = singular_values**2 / num_rows
        return cls(
            num_rows,
            mean,
            vt[top_idx] * signs[:, None],
            variances[top_idx],
            float(variances.sum()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by :meth:`save`."""
        with np.load(io.BytesIO(files.read_bytes(spark, path))) as fields:
            return cls(
                **{
                    name: value if value.ndim else value.item()
                    for name, value in fields.items()
                }
            )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new ``.npz`` file, so later vectors can be whitened exactly like the training data."""
        buffer = io.BytesIO()
        np.savez(buffer, **asdict(self))
        files.write_bytes(spark, path, buffer.getvalue())

    @property
    def dimensions(self) -> int:
        """Dimensionality of the input vectors."""
        return self.mean.shape[1]

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(
        self, df: DataFrame, column: str = "embedding", output_col: str = "whitened"
    ) -> DataFrame:
        """Filter to rows with a valid vector and add its whitened form as ``output_col``, replacing it if present."""
        mean = self.mean
        projection = self.components.T / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            whitened = (
                _subtract_mean(_to_matrix(vectors, len(projection)), mean) @ projection
            )
            return pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * whitened.shape[1], whitened.ravel()
            )

        vector = F.col(column)
        is_valid = (
            is_finite(vector)
            & (F.size(vector) == self.dimensions)
            & F.lit(self.rows > 0)
        )
        # Mark the UDF nondeterministic so Catalyst cannot push it below this filter or duplicate it into another.
        return df.where(is_valid).withColumn(
            output_col, whiten.asNondeterministic()(vector)
        )


def identity_error(
    whitened_df: DataFrame, dimensions: int, column: str = "whitened"
) -> float:
    """Return the maximum absolute difference between the covariance and identity matrices. Requires non-empty input."""
    if not dimensions:
        return 0.0
    vectors = whitened_df.select(column)
    *sums, num_rows = _total(
        vectors,
        dimensions,
        lambda block: np.append(block.sum(axis=0), len(block))[None],
    )[0]
    return float(
        np.abs(
            _compute_gram_matrix(vectors, np.array([sums]) / num_rows, []) / num_rows
            - np.eye(dimensions)
        ).max()
    )
