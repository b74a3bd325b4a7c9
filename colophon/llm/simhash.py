"""Group near-copies of documents by SimHash fingerprints that differ in few bits.

Two fingerprints at most ``distance`` bits apart must be close on at least one of several groups of
bits. Correlated bits share a group, so that the groups are as independent as can be. How far apart a
group's bits may be differs per group: dynamic programming picks the allowances with the least
expected work that still miss no pair. Fingerprints that meet in a group are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from colophon.llm.components import connected_components
from colophon.llm.repeats import LAST
from colophon.llm.storage import stored
from colophon.llm.words import portions, split_words, text_column

BITS = 64
ROW_COST = 100  # a signature that is shuffled costs about as much as so many comparisons


def _prints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, 1, 1 << 20):
        data, offsets = text_column(batch.column(1))
        words = split_words(data.lower(), offsets)
        first, count = words.docs[:-1], np.diff(words.docs)
        number = np.where(count > 0, np.maximum(count - shingle + 1, 1), 0)  # short texts are one shingle
        ends = np.cumsum(number)
        at = np.repeat(first - (ends - number), number) + np.arange(number.sum())
        stop = np.minimum(at + shingle, np.repeat(words.docs[1:], number))
        cuts = zip(words.bounds[at].tolist(), (words.bounds[stop] - 1).tolist())
        text = words.text
        hashes = np.fromiter((xxh64_intdigest(text[a:b], 42) for a, b in cuts), "u8", len(at))
        found = np.zeros(len(count), "u8")
        some = np.flatnonzero(number)
        if len(some):
            bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
            ones = np.add.reduceat(bits, (ends - number)[some], axis=0, dtype="i4")
            found[some] = np.packbits(2 * ones > number[some, None], axis=1, bitorder="little").view("u8").ravel()
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("i8"))], ["id", "print"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``(id, print)`` per row: a bit is set if over half the hashes of the text's word shingles have it.

    A-Z are lower-cased first. Texts with fewer words are one shingle; those without words get 0.
    """
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(partial(_prints, shingle=shingle), "id long, print long")


def _bit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together."""
    total = np.zeros((BITS, BITS), "i8")
    for batch in batches:
        bits = np.unpackbits(batch.column("print").to_numpy().view("u1").reshape(-1, 8), axis=1, bitorder="little").astype("f4")
        total += (bits.T @ bits).astype("i8")
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["pair", "n"])


def bit_groups(together: np.ndarray, rows: int, groups: int) -> list[list[int]]:
    """Equal groups of bits, each grown from its first free bit by the bits that correlate with it most."""
    share = together / max(rows, 1)
    ones = np.diag(share)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    related = np.abs(share - np.outer(ones, ones)) / np.outer(spread, spread)
    free, found = list(range(BITS)), []
    for left in range(groups, 0, -1):
        group = [free.pop(0)]
        while len(group) < (len(free) + len(group)) // left:
            group.append(free.pop(int(np.argmax(related[np.ix_(group, free)].sum(axis=0)))))
        found.append(sorted(group))
    return found


def _ball(width: int, radius: int) -> int:
    return sum(comb(width, k) for k in range(radius + 1))


def plan_probes(together: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits and the radius to probe each with, for the least expected work.

    Two fingerprints meet in a group if each is within the radius r of a common value, which is so if
    they differ in up to 2r of its bits. If they met in no group, they would differ in 2r + 1 bits of each
    at least, so none is missed where these numbers add up to more than ``distance``.
    """
    ones = np.diag(together) / max(rows, 1)
    agree = ones**2 + (1 - ones) ** 2
    best = (float("inf"), [])
    for count in range(1, distance + 2):
        groups = bit_groups(together, rows, count)
        # plans[d]: least work, and radii so far, with which the groups so far account for d bits
        plans = {0: (0.0, [])}
        for group in groups:
            alike, after = float(np.prod(agree[group])), dict(plans)
            for reached, (work, chosen) in plans.items():
                for radius in range(distance // 2 + 1):
                    probes = _ball(len(group), radius)
                    total = work + rows * probes * ROW_COST + rows**2 / 2 * probes**2 * alike
                    to = min(distance + 1, reached + 2 * radius + 1)
                    if total < after.get(to, (float("inf"),))[0]:
                        after[to] = (total, [*chosen, (group, radius)])
            plans = after
        best = min(best, plans.get(distance + 1, best), key=lambda p: p[0])
    return best[1]


def _signatures(batches: Iterator[pa.RecordBatch], plan: list[tuple[list[int], int]]) -> Iterator[pa.RecordBatch]:
    """A row for every value within the radius of a fingerprint's bits, for each group."""
    for batch in batches:
        prints = batch.column("print").to_numpy().view("u8")
        for part, (group, radius) in enumerate(plan):
            own = prints & np.uint64(sum(1 << b for b in group))
            for k in range(radius + 1):
                for flips in combinations(group, k):
                    keys = own ^ np.uint64(sum(1 << b for b in flips))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys), part, "i4")), pa.array(keys.view("i8")), batch.column("print")], ["part", "key", "print"])


def _near(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is near within one large group: each fingerprint is reached once."""
    while len(prints):
        reach, prints = [prints[0]], prints[1:]
        while reach and len(prints):
            print_ = reach.pop()
            near = np.bitwise_count(prints ^ print_) <= distance
            if near.any():
                yield np.full(int(near.sum()), print_), prints[near]
                reach.extend(prints[near])
                prints = prints[~near]


def _links(batches: Iterator[pa.RecordBatch], distance: int, small: int = 32) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints of the same part and key, which come sorted by both."""
    held: list[pa.RecordBatch] = []

    def settle(rows: pa.Table) -> pa.RecordBatch:
        part, key, prints = (rows.column(c).to_numpy() for c in ("part", "key", "print"))
        prints = prints.view("u8")
        begins = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (key[1:] != key[:-1])]))
        sizes = np.diff(np.append(begins, len(prints)))
        found = [(prints[:0], prints[:0])]
        at = np.flatnonzero(np.repeat(sizes <= small, sizes))
        last = np.repeat(begins + sizes, sizes)
        for step in range(1, small):
            at = at[at + step < last[at]]
            near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
            found.append((prints[near], prints[near + step]))
        for begin, size in zip(begins[sizes > small].tolist(), sizes[sizes > small].tolist()):
            found.extend(_near(prints[begin:begin + size], distance))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view("i8")) for x in zip(*found)], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        part, key = batch.column("part").to_numpy(), batch.column("key").to_numpy()
        first = int(np.flatnonzero((part == part[-1]) & (key == key[-1]))[0])  # the last group may go on in the next batch
        if held and (first or (held[-1].column("key")[-1].as_py(), held[-1].column("part")[-1].as_py()) != (key[0], part[0])):
            yield settle(pa.Table.from_batches([*held, batch.slice(0, first)]))
            held = []
        elif first:
            yield settle(pa.Table.from_batches([batch.slice(0, first)]))
        held.append(batch.slice(first))
    if held:
        yield settle(pa.Table.from_batches(held))


def _groups(prints: DataFrame, distance: int) -> DataFrame:
    """``(print, group)`` for every fingerprint; a group is named by one of its fingerprints."""
    distinct = stored(prints.select("print").distinct())
    rows = distinct.count()
    counts = distinct.mapInArrow(_bit_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    together = np.zeros(BITS * BITS)
    for pair, n in counts.collect():  # 64 x 64 numbers at any size
        together[pair] = n
    plan = plan_probes(together.reshape(BITS, BITS), rows, distance)
    links = (distinct.mapInArrow(partial(_signatures, plan=plan), "part int, key long, print long")
             .repartition("part", "key").sortWithinPartitions("part", "key")
             .mapInArrow(partial(_links, distance=distance), "a long, b long"))
    found = connected_components(links)
    return distinct.join(found, distinct["print"] == found["node"], "left").select("print", F.coalesce("component", "print").alias("group"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """``(id, print, component)`` per row of ``docs``.

    ``component`` is the smallest document number that links lead to; fingerprints link at
    ``distance`` differing bits or fewer, whatever their documents' numbers. Null texts count as empty.
    Rows without a document number take part; a component of such rows only is null.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle))
    groups = stored(prints.groupBy("print").agg(F.min("id").alias("id")).join(_groups(prints, distance), "print"))
    least = groups.groupBy("group").agg(F.min("id").alias("component"))
    return prints.join(groups.join(least, "group").select("print", "component"), "print").select("id", "print", "component")


def keep_one_of_each(docs: DataFrame, distance: int = 4) -> DataFrame:
    """The document with the smallest number of each group of near-copies, with the same columns.

    Documents without a number come last. Different texts that share a number, or have none, stay apart.
    """
    names = docs.columns
    # Positions stand for names, so that input columns may have any name.
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))
    number, text = (f"c{names.index(name)}" for name in ("doc_id", "text"))
    plain = plain.withColumns({"number": F.coalesce(F.col(number).cast("long"), F.lit(int(LAST))), "text_id": F.xxhash64(text)})
    prints = stored(fingerprints(plain, "text_id", text).distinct())
    numbers = plain.groupBy("text_id").agg(F.min("number").alias("number"))
    first = (numbers.join(prints.withColumnRenamed("id", "text_id"), "text_id").join(_groups(prints, distance), "print")
             .groupBy("group").agg(F.min(F.struct("number", "text_id")).alias("first")).select("first.*"))
    return (plain.join(first, ["number", "text_id"], "left_semi").dropDuplicates(["number", "text_id"])
            .select(*(F.col(f"c{i}").alias(name) for i, name in enumerate(names))))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = near_copies(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
