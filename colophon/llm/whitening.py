"""Whiten embedding vectors: uncorrelated components of equal variance, from exact sums.

Entries are rounded to whole steps. Each dimension's numbers, less the smallest one, are cut into bit
planes and packed across vectors into words. Counting the bits that two planes share and weighting the
counts by the planes' place values gives the dimensions' exact cross-products, however many vectors there
are. Covariances are centred as whole numbers and become floating point only for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 64  # steps of one unit of an entry
SHIFT = 1000000  # number of the step that starts at zero
BLOCK = 8192  # vectors whose bits are packed together
WIDEST = 20  # bits of the range of one dimension's numbers


@dataclass
class Whitening:
    """A fitted transformation; its size depends on the number of dimensions only."""

    count: int
    low: np.ndarray  # smallest number of each dimension
    sums: list[int]  # of the numbers less ``low``
    axes: np.ndarray  # dimensions x components, scaled to unit variance
    explained: np.ndarray

    def apply(self, numbers: np.ndarray) -> np.ndarray:
        """Components of vectors given as numbers less ``low``."""
        return (numbers - np.array([s / max(self.count, 1) for s in self.sums])) @ self.axes


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    """Step numbers of the entries; what shorter vectors lack counts as zero."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * STEPS).astype("i8") + SHIFT


def bit_planes(numbers: np.ndarray, bits: int) -> np.ndarray:
    """dimensions x bits x words: bit b of every row's number in a dimension, packed across rows."""
    rows, width = numbers.shape
    filled = np.zeros((width, -(-rows // 64) * 64), "i8")
    filled[:, :rows] = numbers.T
    planes = [np.packbits((filled >> b & 1).astype("u1"), axis=1) for b in range(bits)]
    return np.stack(planes, axis=1).view("u8")


def cross_products(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Sums over rows of the products of every two dimensions (upper triangle), from shared bits."""
    width = numbers.shape[1]
    planes, places = bit_planes(numbers, bits), np.int64(1) << np.arange(bits)
    out = np.zeros((width, width), "i8")
    for i in range(width):
        later = planes[i:]
        for b in range(bits):
            shared = np.bitwise_count(planes[i, b] & later).sum(axis=2, dtype="i8")
            out[i, i:] += (shared @ places) << b
    return out


def _sums(batches: Iterator[pa.RecordBatch], low: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Per task, one row for each dimension: its sum and its cross-products with the later ones."""
    width = len(low)
    total, products = np.zeros(width, "i8"), np.zeros((width, width), "i8")
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            numbers = _numbers(batch.column("vector").slice(start, BLOCK), width) - low
            total += numbers.sum(axis=0)
            products += cross_products(numbers, bits)
    yield pa.RecordBatch.from_pydict({"i": np.arange(width, dtype="i4"), "total": total, "products": [products[i, i:] for i in range(width)]})


def _sound(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    wanted = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return wanted.where(F.col("vector").isNotNull() & finite)


def fit(vectors: DataFrame, components: int) -> Whitening:
    """The leading components of all ``vectors`` (columns ``id`` and ``vector``, as :func:`_sound` gives them)."""
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    none = Whitening(0, np.zeros(width, "i8"), [0] * width, np.zeros((width, 0)), np.zeros(0))
    if not width:
        return none
    # An entry that a shorter vector lacks counts as zero.
    entry = [F.coalesce(F.get("vector", F.lit(i)), F.lit(0.0)) for i in range(width)]
    ends = vectors.agg(F.count(F.lit(1)), F.array(*[F.min(e) for e in entry]), F.array(*[F.max(e) for e in entry])).first()
    count, low, high = ends[0], np.floor(np.array(ends[1]) * STEPS), np.floor(np.array(ends[2]) * STEPS)
    spread = float((high - low).max())
    if spread >= 2.0 ** WIDEST or np.abs([low, high]).max() >= 2.0 ** 53:
        raise ValueError(f"entries of one dimension lie over {2 ** WIDEST // STEPS} apart")
    low, bits = low.astype("i8") + SHIFT, max(1, int(spread).bit_length())

    parts = vectors.mapInArrow(lambda batches: _sums(batches, low, bits), "i int, total bigint, products array<bigint>")
    exact = "decimal(38,0)"
    pairs = parts.select("i", "total", F.posexplode("products").alias("j", "product"))
    rows = pairs.groupBy("i", "j").agg(F.sum(F.col("total").cast(exact)), F.sum(F.col("product").cast(exact))).collect()
    sums, centred = [0] * width, np.zeros((width, width))
    products = {}
    for i, j, total, product in rows:
        sums[i] = int(total)
        products[i, i + j] = int(product)
    for (i, j), product in products.items():
        # n * sum(xy) - sum(x) * sum(y) is exact; only the quotient is rounded.
        centred[i, j] = centred[j, i] = (count * product - sums[i] * sums[j]) / (count * count)
    values, axes = np.linalg.eigh(centred)
    values, axes = values[::-1], axes[:, ::-1]
    # Below this share of the largest one a variance is nothing but rounding.
    used = min(components, int((values > values[0] * width * 1e-15).sum()))
    return Whitening(count, low, sums, axes[:, :used] / np.sqrt(values[:used]), values[:used] / max(np.trace(centred), 1e-300))


def _moments(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    size = model.axes.shape[1]
    products = np.zeros((size, size))
    total = np.zeros(size)
    for batch in batches:
        white = model.apply(_numbers(batch.column("vector"), len(model.low)) - model.low)
        products += white.T @ white
        total += white.sum(axis=0)
    yield pa.RecordBatch.from_pydict({"i": np.arange(size, dtype="i4"), "total": total, "products": list(products)})


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """Largest difference between the whitened vectors' covariance and the identity; None without components."""
    size = model.axes.shape[1]
    parts = vectors.mapInArrow(lambda batches: _moments(batches, model), "i int, total double, products array<double>")
    pairs = parts.select("i", "total", F.posexplode("products").alias("j", "product"))
    means, second = np.zeros(size), np.zeros((size, size))
    for i, j, total, product in pairs.groupBy("i", "j").agg(F.sum("total"), F.sum("product")).collect():
        means[i], second[i, j] = total / model.count, product / model.count
    return float(np.abs(second - np.outer(means, means) - np.eye(size)).max()) if size else None


def _transform(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    n, sums = model.count, model.sums
    squared = sum(s * s for s in sums)
    # Products with the sums are exact in two halves, whatever the number of vectors.
    high, lower = np.array([s >> 31 for s in sums], "i8"), np.array([s & (1 << 31) - 1 for s in sums], "i8")
    for batch in batches:
        numbers = _numbers(batch.column("vector"), len(model.low)) - model.low
        own, upper, rest = (numbers ** 2).sum(axis=1).tolist(), (numbers @ high).tolist(), (numbers @ lower).tolist()
        deviation = [Decimal(n * n * q - 2 * n * ((a << 31) + b) + squared) for q, a, b in zip(own, upper, rest)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(model.apply(numbers)), pa.list_(pa.float64()))],
            ["id", "deviation", "whitened"])


def whiten(df: DataFrame, id_col: str, vector_col: str, components: int = 32) -> tuple[DataFrame, Whitening, float | None]:
    """Whitened vectors (``id``, ``deviation``, ``whitened``), the fitted model and its error against the identity.

    ``deviation`` is n^2 times the squared distance from the mean, in steps. Vectors that are null or hold
    null or non-finite entries are left out; shorter ones are filled up with zeros. Repeated rows count as
    often as they occur. Components without variance are left out, so equal vectors, a single one or none
    have empty ``whitened`` lists. Other columns are ignored. Entries of one dimension may lie up to 16384
    apart; wider ones fail.
    """
    vectors = _sound(df, id_col, vector_col)
    model = fit(vectors, components)
    out = vectors.mapInArrow(lambda batches: _transform(batches, model),
                             f"id {df.schema[id_col].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")
    return out, model, identity_error(vectors, model) if model.axes.shape[1] else None


def embedding_whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 32 leading whitened components of every sound vector, one row each."""
    table = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    rows, model, error = whiten(table, "vec_id", "embedding")
    explained = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    return (rows.select("id", "deviation", F.posexplode("whitened").alias("place", "value"))
            .select(F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"),
                    F.col("deviation").cast("bigint").alias("deviation"), F.col("value").alias("whitened"),
                    F.get(explained, F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error")))
