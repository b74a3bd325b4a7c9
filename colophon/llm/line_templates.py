"""Drop lines that follow a template which recurs across documents.

Lines are parsed down a tree of fixed depth: by their number of tokens, then by their leading tokens,
with numbers left open. Each leaf holds as many templates as its lines need. Taken from the most common
line to the rarest, a line follows the first template that has enough of the same words at the same
places after the leading tokens; a line that follows none is a new template. A template found in enough
documents stays in the first of them and is dropped from the others.

Lines travel as hashes; only long enough lines of leaves that hold several kinds of line travel as text.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colophon.llm.revise import revise_texts
from colophon.llm.storage import stored

LAST = 2**63 - 1  # stands for a null document number: it sorts after all others
BLANKS = r"[ \t\r\x0B\f]+"


def open_fields(line: Column) -> Column:
    """The line's tokens, parted by single spaces, with every number left open."""
    opened = F.regexp_replace(line, "[0-9]+", "<*>")
    uneven = reduce(or_, (F.contains(line, F.lit(b)) for b in ("  ", "\t", "\r", "\x0B", "\f")))
    return F.btrim(F.when(uneven, F.regexp_replace(opened, BLANKS, " ")).otherwise(opened))  # few lines need the second pass


def _lines(docs: DataFrame, depth: int) -> DataFrame:
    """Document, place, leaf, hash and open form of every line that has tokens."""
    lines = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("at", "raw")).select("doc", "at", open_fields(F.col("raw")).alias("line"))
    tokens = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    return lines.filter("line != ''").select("doc", "at", F.xxhash64(tokens, F.substring_index("line", " ", depth)).alias("leaf"),
                                             F.xxhash64("line").alias("kind"), "line")


def _comparable(texts: DataFrame, depth: int, similarity: float, min_fixed: int) -> DataFrame:
    """Lines with their fixed words after the leading tokens, the number of words to share, and ``keys``.

    Two lines that share enough words share one of the first few in any fixed order. Long words come first,
    as few lines have them at the same place. ``keys`` are those of the first few that another line of the
    leaf has among its own; lines without any are left out, as they resemble no other.
    """
    later = F.substring("line", F.length(F.substring_index("line", " ", depth)) + 2, F.length("line"))
    # The length in the upper bits sorts long words first; the rest is a hash of the word and its place.
    code = lambda w, i: F.shiftleft(255 - F.least(F.length(w), F.lit(255)).cast("long"), 55) + F.shiftrightunsigned(F.xxhash64(w, i), 9)
    words = F.transform(F.split(later, " "), lambda w, i: F.when(~F.contains(w, F.lit("<*>")), code(w, i)))
    # Stored before any filter, which would otherwise move to the scan and cut up every copy of a line.
    lines = (stored(texts.select("leaf", "kind", "n", F.sort_array(F.array_compact(words)).alias("words")))
             .filter(F.size("words") >= min_fixed)
             .withColumn("need", F.greatest(F.lit(min_fixed), F.ceil(F.size("words") * similarity).cast("int"))))
    keys = lines.select("leaf", "kind", F.explode(F.slice("words", F.lit(1), F.size("words") - F.col("need") + 1)).alias("key"))
    common = keys.groupBy("leaf", "key").agg(F.count("*").alias("lines")).filter("lines > 1").select("leaf", "key")
    return stored(lines.join(keys.join(common, ["leaf", "key"]).groupBy("leaf", "kind").agg(F.collect_list("key").alias("keys")), ["leaf", "kind"]))


def _alike(ahead: DataFrame, behind: DataFrame, lines: DataFrame) -> DataFrame:
    """``(leaf, first, kind)``: lines with a common key, the first more common than the other, that share enough words."""
    place = lambda side: F.struct(f"{side}.n", f"{side}.kind")
    pairs = (ahead.alias("a").join(behind.alias("b"), ["leaf", "key"]).filter(place("a") > place("b"))
             .select("leaf", F.col("a.kind").alias("first"), "b.kind").distinct())
    words = lines.select("leaf", "kind", "words", "need")
    both = (pairs.join(words, ["leaf", "kind"])
            .join(words.toDF("leaf", "first", "first_words", "first_need"), ["leaf", "first"]))
    return both.filter(F.size(F.array_intersect("first_words", "words")) >= F.greatest("first_need", "need")).select("leaf", "first", "kind")


def _followed(lines: DataFrame, ahead: int) -> DataFrame:
    """``(leaf, kind, template)`` of the lines that follow a template.

    In each round the ``ahead`` most common undecided lines of every key are compared with each other.
    One that is among them for all its keys and resembles no more common undecided line is a template, and
    the lines of its keys that resemble it follow it, unless they follow a more common one. So a key that
    very many lines share costs a few comparisons per line and not one per pair. The most common undecided
    line is always decided, which ends the rounds.
    """
    member = lines.select("leaf", "kind", "n", F.size("keys").alias("keys"), F.explode("keys").alias("key"))
    most_common = Window.partitionBy("leaf", "key").orderBy(F.desc("n"), F.desc("kind"))
    undecided, followers = lines.select("leaf", "kind"), []
    while not undecided.isEmpty():
        waiting = member if not followers else member.join(undecided, ["leaf", "kind"], "left_semi")
        top = stored(waiting.withColumn("place", F.row_number().over(most_common)).filter(F.col("place") <= ahead).drop("place"))
        seen = top.groupBy("leaf", "kind").agg((F.count("*") == F.first("keys")).alias("everywhere")).filter("everywhere")
        templates = stored(seen.select("leaf", "kind").join(_alike(top, top, lines), ["leaf", "kind"], "left_anti"))
        followers.append(stored(_alike(top.join(templates, ["leaf", "kind"], "left_semi"), member, lines)))
        decided = templates.union(followers[-1].select("leaf", "kind"))
        undecided = stored(undecided.join(decided, ["leaf", "kind"], "left_anti"))
    if not followers:
        return lines.select("leaf", "kind", F.col("kind").alias("template"))
    most = lines.select("leaf", F.col("kind").alias("first"), "n")
    return (reduce(DataFrame.union, followers).join(most, ["leaf", "first"]).groupBy("leaf", "kind")
            .agg(F.max(F.struct("n", "first"))["first"].alias("template")))


def _shared_templates(lines: DataFrame, kinds: DataFrame, min_docs: int, depth: int, similarity: float, min_fixed: int, ahead: int) -> DataFrame:
    """``(leaf, kind, template)`` of the lines that follow another line's template."""
    leaves = kinds.groupBy("leaf").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).filter(
        (F.col("n") >= min_docs) & (F.col("kinds") > 1)).select("leaf")
    long = lines.filter(F.substring_index("line", " ", depth + min_fixed) != F.col("line"))  # shorter ones can't share enough words
    texts = long.select("leaf", "kind", "line").join(leaves, "leaf").groupBy("leaf", "kind", "line").agg(F.count("*").alias("n"))
    return _followed(_comparable(texts, depth, similarity, min_fixed), ahead)


def drop_template_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 3, depth: int = 3,
                        similarity: float = 0.75, min_fixed: int = 5, ahead: int = 32) -> DataFrame:
    """``docs`` with ``cleaned``, ``n_lines`` and ``n_dropped``.

    Lines share a template if they differ in numbers only, or if after the first ``depth`` tokens they have
    ``min_fixed`` words without digits, and ``similarity`` of all such words, at the same places. ``ahead``
    trades the number of rounds for comparisons and does not change the result.

    Lines without tokens stay. Null texts stay null and have no lines. Null document numbers sort last
    and count as one document, as rows with equal numbers do; these all keep what the first document keeps.
    """
    names = docs.columns
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))
    number = F.coalesce(F.col(f"c{names.index(id_col)}").cast("long"), F.lit(LAST))
    texts = plain.select(number.alias("doc"), F.col(f"c{names.index(text_col)}").alias("text"))
    lines = _lines(texts, depth)
    hashed = stored(lines.drop("line"))
    kinds = hashed.groupBy("leaf", "kind").agg(F.count("*").alias("n"))
    shared = _shared_templates(lines, kinds, min_docs, depth, similarity, min_fixed, ahead)
    named = hashed.join(shared, ["leaf", "kind"], "left").withColumn("template", F.coalesce("template", "kind"))
    recurring = (named.groupBy("leaf", "template", "doc").agg(F.lit(1).alias("one")).groupBy("leaf", "template")
                 .agg(F.count("*").alias("n"), F.min("doc").alias("first")).filter(F.col("n") >= min_docs))
    gone = named.join(recurring, ["leaf", "template"]).filter("doc > first").groupBy("doc").agg(F.collect_set("at").alias("gone"))
    split = plain.withColumns({"doc": number, "lines": F.split(f"c{names.index(text_col)}", "\n")}).join(gone, "doc", "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("gone", F.array().cast("array<int>")))
    cleaned = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    return split.select(*(F.col(f"c{i}").alias(n) for i, n in enumerate(names)), F.when(F.col("lines").isNotNull(), cleaned).alias("cleaned"),
                        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
                        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """A table with the columns of ``documents``, its texts without recurring lines; ``n_chars`` follows the text."""
    return revise_texts(docs, drop_template_lines, "cleaned")


def line_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its recurring lines."""
    return drop_template_lines(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")).drop("text")
