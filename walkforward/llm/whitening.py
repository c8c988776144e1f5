"""Whiten embeddings by covariances that are exact until their eigenvectors are taken."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walkforward.session import cut_lineage

#: Scaled entries from here on are taken for broken: sums of their squares could pass 38 digits.
TOO_LARGE = 2.0**52


def whole_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """Each usable vector with its entries c as whole numbers floor(scale * c) + shift, as ``id`` and ``x``.

    Left out are vectors that are missing or empty, that hold a missing or
    non-finite entry or one of 2**52 or more after scaling, and those of
    another length than most.
    """
    scaled = F.transform(F.col(vector_col), lambda c: c.cast("double") * scale)
    usable = F.coalesce(F.forall(scaled, lambda c: F.abs(c) < TOO_LARGE), F.lit(False)) & (F.size(vector_col) > 0)
    rows = vectors.where(usable).select(F.col(id_col).alias("id"), F.transform(scaled, lambda c: F.floor(c) + shift).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (lengths["size"] if lengths else 0))


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The column ``x`` of lists of one length, as rows."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def squared_sums(rows: DataFrame, centre: np.ndarray) -> dict[tuple[int, int], int]:
    """Exact sums of squares over all rows: of each centred dimension (i, i), and of each two dimensions' sum (i, j).

    Tasks add up their rows, so one number for each pair and task is shuffled
    and one for each pair comes to the driver.
    """
    size = len(centre)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(size - i, dtype=object) for i in range(size)]
        for batch in filter(len, batches):
            x = as_matrix(batch) - centre
            if len(x) * (2 * int(np.abs(x).max())) ** 2 >= 2**63:
                x = x.astype(object)
            for i in range(size):
                sums = x[:, i:] + x[:, i:i + 1]
                sums[:, 0] = x[:, i]
                total[i] += (sums * sums).sum(axis=0).astype(object)
        yield pa.RecordBatch.from_pylist([{"i": i, "j": i + k, "squares": str(value)} for i in range(size) for k, value in enumerate(total[i])],
                                         pa.schema([("i", pa.int32()), ("j", pa.int32()), ("squares", pa.string())]))

    parts = rows.select("x").mapInArrow(add_up, "i int, j int, squares string")
    sums = parts.groupBy("i", "j").agg(F.sum(F.col("squares").cast("decimal(38,0)")).alias("squares"))
    return {(r.i, r.j): int(r.squares) for r in sums.collect()}


def covariance(n: int, sums: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """Covariances from variances alone: that of a sum of two dimensions exceeds their own two by twice their covariance.

    Everything is a whole number until the final division.
    """
    size = len(sums)
    own = [n * squares[i, i] - sums[i] ** 2 for i in range(size)]
    matrix = np.empty((size, size))
    for i in range(size):
        matrix[i, i] = own[i] / n**2
        for j in range(i + 1, size):
            both = n * squares[i, j] - (sums[i] + sums[j]) ** 2
            matrix[i, j] = matrix[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    return matrix


def covariance_error(vector: Column, size: int) -> Column:
    """An aggregate: the largest absolute entry of the vectors' covariance minus the identity."""
    at = [F.get(vector, F.lit(i)) for i in range(size)]
    own = [F.var_pop(c) for c in at]
    errors = [F.abs(v - 1) for v in own]
    errors += [F.abs(F.var_pop(at[i] + at[j]) - own[i] - own[j]) / 2 for i in range(size) for j in range(i + 1, size)]
    return F.array_max(F.array(*errors))


def whiten(vectors: DataFrame, components: int = 8, *, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """Project vectors on their first principal components, each scaled to variance 1.

    Entries become whole numbers (see ``whole_vectors``, which also says what
    is left out), are centred at the whole number next to their mean, and the
    rest of the mean is taken off exactly.  The driver gets one number for each
    pair of dimensions.

    Returns id, component (from 1, by falling variance), n (vectors used),
    deviation (exact sum over dimensions of (n * x - sum of x)**2, a decimal,
    null beyond 38 digits), whitened, explained (the component's share of the
    variance) and identity_error (how far the covariance of the result is from
    the identity, measured on the result).

    Vectors with fewer dimensions than ``components`` have fewer components.  A
    component without variance, as when all vectors are equal, has whitened 0,
    explained 0 and an identity_error of 1.  Repeated rows count each, rows
    without an id are kept, and a table without usable vectors gives no rows.
    """
    spark, id_type = vectors.sparkSession, vectors.schema[id_col].dataType.simpleString()
    rows = cut_lineage(whole_vectors(vectors, id_col=id_col, vector_col=vector_col, scale=scale, shift=shift))
    first = rows.select(F.size("x")).first()
    if first is None:
        return spark.createDataFrame([], f"`{id_col}` {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    size = first[0]
    n, *sums = rows.agg(F.count("*"), *[F.sum(F.get("x", F.lit(i))) for i in range(size)]).first()
    centre = np.array([round(s / n) for s in sums], dtype=np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]

    matrix = covariance(n, rest, squared_sums(rows, centre))
    values, axes = np.linalg.eigh(matrix)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    # What rounding leaves of a zero is no variance.
    real = values > max(matrix.trace(), 0) * size * np.finfo(float).eps
    axes = np.where(real, axes / np.sqrt(np.where(real, values, 1)), 0)
    explained = [float(v) / matrix.trace() if ok else 0.0 for v, ok in zip(values, real, strict=True)]
    mean_rest = np.array([r / n for r in rest])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = as_matrix(batch) - centre
            exact = n * x.astype(object) - np.array(rest, dtype=object)
            deviation = pa.array([str(d) for d in (exact * exact).sum(axis=1)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), deviation, pa.array(list((x - mean_rest) @ axes))], ["id", "deviation", "whitened"])

    made = cut_lineage(rows.mapInArrow(project, f"id {id_type}, deviation string, whitened array<double>"))
    error = made.agg(covariance_error(F.col("whitened"), len(explained))).first()[0]
    shares = F.array(*map(F.lit, explained))
    return made.select(F.col("id").alias(id_col), F.expr("try_cast(deviation AS decimal(38,0))").alias("deviation"),
                       F.posexplode("whitened").alias("at", "whitened")).select(
        id_col, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
