"""Find stretches of words that repeat periodically, such as a line said over and over, and collapse them.

A run with period q is a longest stretch in which words q apart are equal. The words' suffix automaton
links every prefix to its suffixes, as a path to the root on which a suffix's last end is noted. Appending
a word recolours its path: parts of the path share their last end, so each part tells how long a suffix
ended d words earlier. If it is longer than d, the two overlap or touch and form a square, and the longest
such suffix reaches back to the start of its run; later words move the run's end. Splay trees hold the
parts of the paths, as in a link-cut tree, so a word takes a logarithmic number of steps on average.

Only stretches that can hold a run go through the automaton: within one, every three words in a row have
occurred at most a period earlier, which a sort tells for all texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.llm.repeats import binary_array, without
from colophon.llm.words import Words, portions, split_words, text_column

GRAM = 3
MIX = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Links and longest lengths of the suffix automaton's states, and the state of each prefix."""
    follow: list[dict[int, int]] = [{}]
    link, size, prefixes, last = [-1], [0], [], 0
    for word in words:
        state, new = last, len(size)
        size.append(size[last] + 1)
        follow.append({})
        link.append(0)
        while state >= 0 and word not in follow[state]:
            follow[state][word] = new
            state = link[state]
        if state >= 0:
            target = follow[state][word]
            if size[target] > size[state] + 1:
                shorter = len(size)
                size.append(size[state] + 1)
                follow.append(follow[target].copy())
                link.append(link[target])
                link[target] = shorter
                while state >= 0 and follow[state].get(word) == target:
                    follow[state][word] = shorter
                    state = link[state]
                target = shorter
            link[new] = target
        prefixes.append(new)
        last = new
    return link, size, prefixes


def runs_of(words: list[int], times: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of ``times`` periods and ``shortest`` words or more."""
    up, size, prefixes = _automaton(words)
    # A path's part is a splay tree ordered by length; ``up`` of its top leads to the next part. 0 is none.
    left, right, ended = [0] * len(up), [0] * len(up), [-1] * len(up)

    def turn(node: int, above: int) -> None:
        top = up[above]
        if left[above] == node:
            moved = left[above] = right[node]
            right[node] = above
        else:
            moved = right[above] = left[node]
            left[node] = above
        if moved:
            up[moved] = above
        up[above], up[node] = node, top
        if top and left[top] == above:
            left[top] = node
        elif top and right[top] == above:
            right[top] = node
        else:
            ended[node] = ended[above]  # the top of a part knows where its suffixes ended last

    def splay(node: int) -> None:
        while True:
            above = up[node]
            if not above or (left[above] != node and right[above] != node):
                return
            top = up[above]
            if top and (left[top] == above or right[top] == above):
                straight = (left[top] == above) == (left[above] == node)
                turn(above if straight else node, top if straight else above)
                above = up[node]
            turn(node, above)

    found: dict[tuple[int, int], int] = {}
    for end, prefix in enumerate(prefixes):
        node, below = prefix, 0
        while node > 0:
            splay(node)
            before, length = ended[node], size[node]
            distance = end - before
            if before >= 0 and length >= (times - 1) * distance and length + distance >= shortest:
                found[end - distance - length + 1, distance] = end + 1
            if right[node]:
                ended[right[node]] = before
            right[node] = below
            node, below = up[node], node
        ended[below] = end
        splay(prefix)
    return sorted((start, stop - start, period) for (start, period), stop in found.items())


def _suspects(ids: np.ndarray, docs: np.ndarray, times: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and last word + 1 of separate stretches that hold every run entirely."""
    n = len(ids) - GRAM + 1
    if n < 2:
        return np.zeros(0, "i8"), np.zeros(0, "i8")
    mixed = np.zeros(n, "u8")
    for i in range(GRAM):
        mixed = (mixed + ids[i:i + n].astype("u8") + np.uint64(1)) * MIX
    # Sorted by hash, then place. Equal hashes of different words only add suspects.
    bits = np.uint64(n.bit_length())
    keys = np.sort((mixed >> bits << bits) | np.arange(n, dtype="u8"))
    place = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype("i8")
    again = np.flatnonzero(keys[1:] >> bits == keys[:-1] >> bits)
    back = np.full(n + 1, np.iinfo("i8").max)
    back[place[again + 1]] = place[again + 1] - place[again]
    # Words of two texts in a row, or with the earlier place in another text, are no repeats.
    text = np.searchsorted(docs, np.arange(n), "right") - 1
    back[:n][(np.arange(n) + GRAM > docs[text + 1]) | (np.arange(n) - back[:n] < docs[text])] = np.iinfo("i8").max
    near = np.flatnonzero(back < np.iinfo("i8").max)
    starts, stops, period = [], [], 1
    while len(near) and period < 2 * int(np.diff(docs).max()):
        # Periods over half of this one and up to it: so many repeats in a row lie at most a period back.
        some = near[back[near] <= period]
        cuts = np.flatnonzero(np.diff(some) != 1)
        first, last = some[np.concatenate([[0], cuts + 1])] if len(some) else some, some[np.concatenate([cuts, [-1]])] if len(some) else some
        enough = last - first + 1 >= max((times - 1) * (period // 2 + 1) - GRAM + 1, shortest - period - GRAM + 1)
        first, last = first[enough], last[enough]
        starts.append(np.maximum(first - period, docs[text[first]]))
        stops.append(last + GRAM)
        period *= 2
    start, stop = (np.concatenate([np.zeros(0, "i8"), *part]) for part in (starts, stops))
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate(stop[order])
    new = np.concatenate([np.ones(min(1, len(start)), bool), start[1:] >= reach[:-1]])
    return start[new], reach[np.concatenate([new[1:], np.ones(min(1, len(start)), bool)])]


def _runs(words: Words, times: int, shortest: int) -> list[list[dict]]:
    ids = words.array().dictionary_encode().indices.to_numpy()
    out: list[list[dict]] = [[] for _ in words.docs[1:]]
    for start, stop in zip(*(part.tolist() for part in _suspects(ids, words.docs, times, shortest))):
        doc = int(np.searchsorted(words.docs, start, "right")) - 1
        out[doc] += [{"start": start - int(words.docs[doc]) + s, "length": size, "period": q}
                     for s, size, q in runs_of(ids[start:stop].tolist(), times, shortest)]
    return [sorted(runs, key=lambda r: (r["start"], r["period"])) for runs in out]


def _collapse(words: Words, runs: list[list[dict]]) -> pa.Array:
    """The texts' words joined by spaces, less what follows the first period of each run."""
    spans = [(int(base) + r["start"] + r["period"], int(base) + r["start"] + r["length"]) for base, of in zip(words.docs, runs) for r in of]
    depth = np.zeros(len(words.bounds) + 1, "i8")
    if spans:
        start, stop = np.array(spans).T
        np.add.at(depth, start, 1)
        np.add.at(depth, stop, -1)
    dropped = np.cumsum(depth)[:len(words.bounds) - 1] > 0
    sizes = np.where(dropped, 0, np.diff(words.bounds))
    total = np.concatenate([[0], np.cumsum(sizes)])[words.docs]
    places = np.flatnonzero(dropped)
    kept = without(words.text, words.bounds[places], words.bounds[places + 1])
    ends = total[1:][np.diff(total) > 0] - 1  # no space follows the last word of a text
    return binary_array(without(kept, ends, ends + 1), np.maximum(np.diff(total) - 1, 0))


def _scan(batches: Iterator[pa.RecordBatch], times: int, shortest: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
    for batch in portions(batches, "text"):
        words = split_words(*text_column(batch.column("text")))
        runs = _runs(words, times, shortest)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.docs)), pa.array(runs, kind), _collapse(words, runs)],
                                         ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", times: int = 4, shortest: int = 6) -> DataFrame:
    """Per text: ``doc_id``, ``n_words``, its ``runs`` and the text ``collapsed`` (UTF-8) to one period of each.

    A run repeats words at its smallest period, is at least ``times`` periods and ``shortest`` words long and
    cannot be extended; runs may overlap and are sorted by start, then period. A word stays unless some
    run holds it after that run's first period; words are joined by single spaces. A null text has no words.
    Repeated rows each get their own result; other columns are ignored, whatever their names. A long text
    takes some 1,000 bytes of memory for each word of a stretch with runs, and time in proportion.
    """
    if times < 3 or shortest < 4:
        raise ValueError("runs have three periods and four words at least")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _scan(batches, times, shortest),
                           f"doc_id {kind}, n_words bigint, runs {RUNS}, collapsed binary")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    # Of equally long runs the first, and of those the one with the smallest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (periodic_runs(docs).withColumn("best", best)
            .withColumns({"start": -F.col("best.before"), "length": F.col("best.length"), "period": -F.col("best.shorter")})
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "start", "length", "period",
                    F.expr("1000 * length div period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
