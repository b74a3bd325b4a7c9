"""Group near-copies of embedding vectors within each label.

Each pass hashes every vector by random planes through the vectors' mean, sorts the vectors by the
concatenated hash bits and compares each with the neighbours in a bounded window. Similar vectors agree
in most bits, so they mostly sort near each other in at least one pass. Passes are run in rounds. A round
has as many as evenly spread vectors need; where vectors are crowded it finds fewer links, so rounds go on
until one adds next to nothing to what is joined already. Pairs found in any pass are joined into groups;
within a group all links are then counted, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.llm.components import connected_components
from colophon.llm.storage import stored

PLANES = 64
SLACK = 1e-5  # single precision picks the pairs that double precision decides


def passes_for(vectors: int, cosine: float, window: int, miss: float) -> int:
    """How many passes miss a pair at the threshold with a chance of ``miss`` among evenly spread vectors.

    Two vectors get into one window if they agree in as many leading bits as tell windows apart.
    """
    bits = log2(max(2.0, vectors / window))
    together = (1 - acos(cosine) / pi) ** bits
    return ceil(log(miss) / log(1 - together))


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors; shorter ones are filled up with zeros."""
    values, sizes = column.flatten().to_numpy().astype("f8"), column.value_lengths().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0))
    if not (sizes == width).all():
        filled = np.zeros((len(sizes), width))
        filled[np.arange(width) < sizes[:, None]] = values
        values = filled
    values = values.reshape(len(sizes), width)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # squares of very small numbers would vanish
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the unit vectors, one row per dimension."""
    total = np.zeros(0)
    for batch in batches:
        if batch.num_rows:
            more = _matrix(batch.column("vector")).sum(axis=0)
            total = np.pad(total, (0, max(0, len(more) - len(total))))
            total[:len(more)] += more
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])


def _codes(batches: Iterator[pa.RecordBatch], passes: range, centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every vector once per pass, with its hash bits as a number to sort by."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = _matrix(batch.column("vector"))
        vectors -= centre[:vectors.shape[1]]
        for number in passes:
            planes = np.random.default_rng(number).standard_normal((vectors.shape[1], PLANES))
            code = np.packbits(vectors @ planes > 0, axis=1).view(">i8").ravel().astype("i8")
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(code), number, "i4")), pa.array(code), *batch.columns],
                                             ["pass", "code", *batch.schema.names])


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that links lead to, for each of ``n`` positions."""
    root = np.arange(n)
    while True:
        low, after = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _neighbours(batches: Iterator[pa.RecordBatch], cosine: float, window: int) -> Iterator[pa.RecordBatch]:
    """Links that join the similar vectors among window neighbours; the last window goes on with the next batch."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        number, ids = rows.column("pass").to_numpy(), rows.column("id").to_numpy()
        space = rows.column("space").combine_chunks().dictionary_encode()
        space = (space.chunk(0) if isinstance(space, pa.ChunkedArray) else space).indices.to_numpy()
        vectors = rows.column("vector").combine_chunks()
        vectors = _matrix(vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors)
        rough, found = vectors.astype("f4"), [(np.zeros(0, "i8"),) * 2]
        for step in range(1, min(window, len(ids) - 1) + 1):
            near = np.flatnonzero((np.einsum("ij,ij->i", rough[:-step], rough[step:]) >= cosine - SLACK)
                                  & (number[:-step] == number[step:]) & (space[:-step] == space[step:]))
            sure = near[np.einsum("ij,ij->i", vectors[near], vectors[near + step]) >= cosine]
            found.append((sure, sure + step))
        a, b = (np.concatenate(x) for x in zip(*found))
        root = _roots(len(ids), a, b)
        moved = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])
        held = pa.Table.to_batches(rows.slice(max(0, len(ids) - window)).combine_chunks())[0]


def _linked(table: pa.Table, cosine: float) -> pa.Table:
    """For each vector of a block (or of two blocks against each other) how many others it links with."""
    table = table.combine_chunks()
    vectors = table.column("vector").combine_chunks()
    vectors = _matrix(vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors)
    ids, size, component, side, one, two = (table.column(c).to_numpy() for c in ("id", "size", "component", "side", "one", "two"))
    left = side == one
    right = side == two
    linked = (vectors[left] @ vectors[right].T >= cosine) & (component[left][:, None] == component[right])
    linked &= ids[left][:, None] != ids[right]
    counts = np.zeros(len(ids), "i8")
    counts[left] += linked @ size[right]
    if one[0] != two[0]:
        counts[right] += size[left] @ linked
    return pa.table({"id": ids, "n": counts})


def _joined(distinct: DataFrame, cosine: float, window: int, miss: float) -> DataFrame:
    """``(node, component)`` of the vectors that link with others; ``distinct`` has ``space``, ``id`` and ``vector``.

    Rounds end when one adds no more than a share of ``miss`` to the joined vectors. The next one would add
    less still, as what is left to find only shrinks.
    """
    vectors = distinct.select("space", "id", "vector")
    most = distinct.groupBy("space").count().agg(F.max("count"), F.sum("count")).first()
    sums = vectors.mapInArrow(_sums, "place long, total double").groupBy("place").agg(F.sum("total")).collect()  # one row per dimension
    centre = np.zeros(len(sums))
    for place, total in sums:
        centre[place] = total / most[1]
    step, done, groups, joined = passes_for(most[0] or 1, cosine, window, miss), 0, None, 0
    while True:
        links = (vectors.mapInArrow(partial(_codes, passes=range(done, done + step), centre=centre),
                                    "pass int, code long, space string, id long, vector array<double>")
                 .repartitionByRange("pass", "space", "code").sortWithinPartitions("pass", "space", "code")
                 .mapInArrow(partial(_neighbours, cosine=cosine, window=window), "a long, b long"))
        groups = stored(connected_components(links if groups is None else links.union(groups)))
        before, joined = joined, groups.filter("node != component").count()
        if done and joined - before <= miss * joined:
            return groups
        done += step


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.93,
                 window: int = 64, miss: float = 0.002, block: int = 2048) -> DataFrame:
    """``(id, n_links, component, kept)`` per row.

    Vectors link if their labels are equal and not null and their cosine is ``cosine`` at least; equal
    vectors are compared once. Vectors that are null, empty, zero or hold null or non-finite numbers, and
    vectors of different length, don't link, nor do rows without a number. Rows that share a number but
    not the vector are taken together: each has the links of all of them.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("own"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0),
                       F.lit(False)) & F.col("label").isNotNull() & F.col("own").isNotNull()
    rows = rows.withColumn("space", F.when(sound, F.concat_ws(":", F.col("label").cast("string"), F.size("vector"))))
    distinct = stored(rows.filter("space is not null").groupBy("space", "vector").agg(F.min("own").alias("id"), F.count("*").alias("size")))
    groups = _joined(distinct, cosine, window, miss)
    members = distinct.join(groups, distinct["id"] == groups["node"]).drop("node", "space")
    sizes = members.groupBy("component").agg(F.count("*").alias("members"))

    def count_links(table: pa.Table) -> pa.Table:
        return _linked(table, cosine)

    # Small groups share a block. A large group is cut into several, and each two of them meet.
    bins = 1 + members.count() // block
    sides = F.ceil(F.col("members") / block).cast("int")
    side = F.when(sides > 1, F.pmod(F.xxhash64("id"), sides)).otherwise(0).cast("int")
    place = F.when(sides > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(bins)))
    pairs = F.transform(F.sequence(F.lit(0), sides - 1), lambda other: F.struct(F.least("side", other).alias("one"), F.greatest("side", other).alias("two")))
    counted = (members.join(sizes, "component").withColumns({"side": side, "place": place}).withColumn("pair", F.explode(pairs))
               .select("id", "size", "component", "vector", "side", "place", "pair.one", "pair.two")
               .groupBy("place", "one", "two").applyInArrow(count_links, "id long, n long")
               .groupBy("id").agg(F.sum("n").alias("n")))
    known = (distinct.join(groups, distinct["id"] == groups["node"], "left").join(counted, "id", "left")
             .select("space", "vector", (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "own")
    return rows.join(known, ["space", "vector"], "left").select(
        F.col("own").alias("id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component"),
        F.col("own").eqNullSafe(component).alias("kept"))


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    found = link_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
