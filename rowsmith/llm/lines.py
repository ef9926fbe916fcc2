"""Repeated lines, found by an exact set-similarity join.

A line is the set of its runs of five words; a line of fewer words is one token.
Two lines match if their sets have a Jaccard similarity of 0.8 or more, and every
line that matches an earlier one (by document, then position) is removed.

All tokens have one order, from rare to frequent.  If two sets are that similar,
then the first tokens of each (the prefix) have one in common, so only lines with
a common prefix token are compared.  Sizes, and places of the common token, rule
out most of the other pairs; for the rest the sets are intersected.  Equal sets count once: a line that a third of all documents repeat
is one set, and a set needs only one match, so no list of pairs is made.

Everything runs in native functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.text import BLANKS, documents, row_key, small, sql_words, with_positions
from rowsmith.session import cut_lineage

TOKEN_WORDS = 5
SIMILARITY = 0.8
SKETCH = 1 << 16
TINY = 1e-9
COUNTS = ("n_lines", "n_removed")
KEY = "__row_key"


def _hashed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("h", F.transform(sql_words(F.col("line")), lambda w: F.xxhash64(w))).drop("line")


def split_lines(docs: DataFrame, *others: str) -> DataFrame:
    """Rows ``(place, line)`` and other columns; the place orders lines by document, then position.

    Documents without id come last.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id")
    return docs.select(order, row_key().alias("row"), F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"), *others).select(
        F.struct("id", "row", "line_no").alias("place"), "line", *others)


def lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Rows ``(place, line)`` for some places only; other lines go before anything is shuffled."""
    numbers = cut_lineage(places.groupBy(F.col("place.row").alias("held")).agg(
        F.collect_set("place.line_no").alias("numbers")))
    held = docs.select("doc_id", "text").join(small(numbers), row_key() == F.col("held"))
    return split_lines(held, "numbers").where(F.array_contains("numbers", F.col("place.line_no"))).drop("numbers")


def token_classes(docs: DataFrame) -> list[int]:
    """How frequent tokens are: for each of ``SKETCH`` buckets twice the logarithm (base 2) of its count.

    All tokens of all lines are counted.  A bucket holds many rare tokens, so
    what stands out are the tokens that would be in many prefixes.
    """
    run = "xxhash64(" + ", ".join(f"element_at(h, i + {k})" for k in range(TOKEN_WORDS)) + ")"
    counted = with_positions(_hashed(split_lines(docs)), "h", TOKEN_WORDS).groupBy(
        F.pmod(F.expr(run), F.lit(SKETCH)).cast("int").alias("bucket")).count().collect()
    classes = [0] * SKETCH
    for r in counted:
        classes[r.bucket] = min(63, round(2 * math.log2(r["count"])))
    return classes


def _tokens(lines: DataFrame, classes: list[int]) -> DataFrame:
    """Replace ``line`` by ``tokens``: distinct, the rare ones first, ties by hash."""
    rest = ", ".join(f"h[i + {k}]" for k in range(1, TOKEN_WORDS))
    # A constant that the optimizer folds into one array.
    table = F.split(F.lit(",".join(map(str, classes))), ",").cast("array<bigint>")
    rank = lambda t: F.shiftleft(F.element_at(table, t.bitwiseAND(F.lit(SKETCH - 1)).cast("int") + 1), 57)
    return _hashed(lines).withColumn("tokens", F.expr(f"""
        CASE WHEN size(h) >= {TOKEN_WORDS}
             THEN transform(slice(h, 1, size(h) - {TOKEN_WORDS - 1}), (x, i) -> xxhash64(x, {rest}))
             WHEN size(h) > 0 THEN array(xxhash64(h)) ELSE array() END""")).drop("h").withColumn(
        "tokens", F.sort_array(F.array_distinct(F.transform("tokens", lambda t: rank(t).bitwiseOR(
            F.shiftrightunsigned(t, 7))))))


def _near(n: str, m: str, similarity: float) -> Column:
    """Whether sets of two sizes can have the similarity."""
    return F.least(n, m) >= similarity * F.greatest(n, m) - TINY


def _parities(tokens: str) -> Column:
    """64 bits, each telling whether an odd number of tokens falls to it."""
    return F.aggregate(tokens, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), t.bitwiseAND(F.lit(63)).cast("int"))))


def _comparable(similarity: float) -> Column:
    """Whether the sets of rows ``a`` and ``b`` meet at a token, ``b`` comes first and they can have the similarity.

    Without their tokens it is known that their sizes must be near, that enough tokens must
    follow the common one, and that no more bits may differ than tokens can.
    """
    meet = (F.col("a.token") == F.col("b.token")) & (F.col("b.place") < F.col("a.place"))
    both = F.col("a.n") + F.col("b.n")
    after = F.least(F.col("a.n") - F.col("a.rank"), F.col("b.n") - F.col("b.rank"))
    return meet & _near("a.n", "b.n", similarity) & (after >= similarity / (1 + similarity) * both - TINY) & (
        F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= (1 - similarity) / (1 + similarity) * both + TINY)


def _similar(similarity: float) -> Column:
    """Whether the sets of lines ``a`` and ``b`` have the similarity; sizes are compared first."""
    least = similarity / (1 + similarity) * (F.col("a.n") + F.col("b.n")) - TINY
    return _near("a.n", "b.n", similarity) & (
        F.size(F.array_intersect("a.tokens", "b.tokens")) >= least)


def _matched(met: DataFrame, full: DataFrame, similarity: float) -> DataFrame:
    """The sets that are similar to an earlier one, among those ``met`` at common prefix tokens.

    Each set is first compared with the earliest one at each of its tokens.
    That settles most copies at one comparison each.
    """
    earliest = met.groupBy("token").agg(F.min(F.struct("place", "set"))["set"].alias("first"))
    met = cut_lineage(met.join(earliest, "token"))
    pairs = met.where(F.col("set") != F.col("first")).select("set", "first").distinct()
    known = pairs.join(full, "set").alias("a").join(
        full.alias("b"), F.col("a.first") == F.col("b.set")).where(_similar(similarity))
    known = cut_lineage(known.select(F.col("a.set").alias("similar")).distinct())
    # What is left is compared with later sets at the token, if one of them is possible at all.
    others = met.where(F.col("set") != F.col("first"))
    rest = cut_lineage(others.join(known, F.col("set") == F.col("similar"), "left_anti").alias("a").join(
        others.alias("b"), _comparable(similarity), "left_semi"))
    others = others.alias("b").join(rest.alias("a"), _comparable(similarity), "left_semi")
    found = rest.join(full.drop("n"), "set").alias("a").join(
        others.join(full.drop("n"), "set").alias("b"), _comparable(similarity) & _similar(similarity), "left_semi")
    return cut_lineage(known.unionByName(found.select(F.col("a.set").alias("similar"))).distinct())


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The ``place`` of every line that matches an earlier line."""
    classes = token_classes(docs)
    size = F.size("tokens")
    prefix = F.slice("tokens", F.lit(1), (size - F.ceil(similarity * size - TINY) + 1).cast("int"))
    # The condition comes after the checkpoint: before it, the optimizer would compute the tokens once more for it.
    lines = cut_lineage(_tokens(split_lines(docs), classes).select(
        "place", size.alias("n"), F.xxhash64("tokens").alias("set"), _parities("tokens").alias("bits"), prefix.alias("prefix")
    )).where(F.col("n") > 0)
    sets = cut_lineage(lines.groupBy("set").agg(
        F.min("place").alias("first"), F.max("bits").alias("bits"), F.count(F.lit(1)).alias("count")))
    # Most tokens stand in one set only.  One shuffle of a few numbers each tells them from the others.
    prefixes = lines.select("set", "n", "prefix").dropDuplicates(["set"])
    by_size = Window.partitionBy("token").orderBy("n")
    met = prefixes.select("set", "n", F.posexplode("prefix").alias("rank", "token")).select(
        "*", F.lag("n").over(by_size).alias("below"), F.lead("n").over(by_size).alias("above"))
    # Only sets whose size is near enough to that of another one at the token can be similar.
    met = met.where((F.col("below") >= similarity * F.col("n") - TINY) | (F.col("n") >= similarity * F.col("above") - TINY))
    met = cut_lineage(met.drop("below", "above").join(sets.select("set", "bits", F.col("first").alias("place")), "set"))
    later = cut_lineage(met.alias("a").join(met.alias("b"), _comparable(similarity), "left_semi"))
    met = cut_lineage(later.unionByName(met.alias("b").join(later.alias("a"), _comparable(similarity), "left_semi")).distinct())
    chosen = cut_lineage(met.select("set", "place").distinct())
    full = cut_lineage(_tokens(lines_at(docs, chosen).join(chosen, "place"), classes).select("set", size.alias("n"), "tokens"))
    matched = _matched(met, full, similarity)
    verdicts = sets.join(matched, F.col("set") == F.col("similar"), "left").select(
        "set", "first", F.col("similar").isNotNull().alias("matched"), "count").where((F.col("count") > 1) | F.col("matched"))
    return lines.select("place", "set").join(verdicts, "set").where(
        F.col("matched") | (F.col("place") != F.col("first"))).select("place")


def without_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """All documents with their later matches removed from ``text``, and ``n_lines`` and ``n_removed``.

    Blank lines stay.  NULL texts stay NULL and have no lines.  Documents without id
    come after all others, and those that share an id are ordered by a hash of their
    text; rows equal in id and text are one document and stay alike.  Other columns
    are kept as they are, but for columns named ``n_lines`` or ``n_removed``.
    """
    removed = small(cut_lineage(repeated_lines(docs, similarity).groupBy(F.col("place.row").alias("row")).agg(
        F.collect_set("place.line_no").alias("numbers")))).alias("removed")
    numbers, lines = F.col("removed.numbers"), F.split("docs.text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains(numbers, i)), "\n")
    rows = docs.withColumn(KEY, row_key()).alias("docs").join(removed, F.col(f"docs.{KEY}") == F.col("removed.row"), "left")
    return rows.select(
        *(F.when(numbers.isNull(), F.col("docs.text")).otherwise(kept).alias("text") if c == "text" else F.col(f"docs.`{c}`")
          for c in docs.columns if c not in COUNTS),
        F.when(F.col("docs.text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce(F.size(numbers), F.lit(0)).alias("n_removed"))


def keep_first_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without repeated lines; those of which no word is left go."""
    clashing = {c: f"__{c}" for c in docs.columns if c in COUNTS}
    rows = without_repeated_lines(docs.withColumnsRenamed(clashing), similarity).where(
        (F.col("n_removed") == 0) | (F.btrim(F.col("text"), F.lit(BLANKS)) != "")).drop(*COUNTS)
    return rows.withColumnsRenamed({new: old for old, new in clashing.items()}).select(docs.columns)


def line_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repeated lines removed."""
    return without_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))
