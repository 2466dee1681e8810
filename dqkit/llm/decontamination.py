"""Benchmark decontamination with a positional inverted index.

The index stores postings (term, document, position). Terms are pairs of
neighbouring words, which keeps the lists of common words short, and only
terms of the benchmark are stored. For every window of a benchmark item the
terms with the shortest lists open the search, so many that a near match cannot
lack them all: their postings, moved back by the term's offset in the item, say
where the item would have to start. The lists of the other terms are then
intersected at those offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dqkit.llm.common import broadcast_if_small, identity, stored, words

WINDOW = 13
NEAR = 0.6

DOCUMENT = ["key", "check"]  # identifies a document, common.identity


def _term(words_column: str, position: str, span: int) -> Column:
    """The term of ``span`` neighbouring words at a position; null where the text ends before it does."""
    following = F.get(words_column, F.col(position) + (span - 1))
    return F.when(following.isNotNull(), F.concat_ws(" ", F.get(words_column, F.col(position)), following) if span == 2 else following)


def item_terms(benchmark: DataFrame, span: int, window: int) -> DataFrame:
    """Terms of benchmark items: ``item, offset, term, needed``, ``needed`` being the terms in a row that make a window.

    Items of one word have terms of one word (``span`` 1), all others of two.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words(F.col("text")).alias("words")).distinct()
    items = items.where(F.size("words") == 1 if span == 1 else F.size("words") > 1)
    return (
        items.select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words", F.posexplode("words").alias("offset", "word"))
        .withColumn("term", _term("words", "offset", span))
        .where(F.col("term").isNotNull())
        .select("item", "item_id", "offset", "term", (F.least(F.size("words"), F.lit(window)) - span + 1).alias("needed"))
    )


def postings(docs: DataFrame, terms: DataFrame, span: int) -> DataFrame:
    """Postings of ``terms`` in the documents: ``doc_id, key, check, position, term, n_words``.

    The row of a document's last word also carries its number of words, with a
    null term where that word starts none, so that every document is there.
    """
    known = terms.select(F.xxhash64("term").alias("term_hash")).distinct().withColumn("known", F.lit(True))
    read = docs.select("doc_id", *identity(), words(F.col("text")).alias("words"))
    placed = read.select("*", F.posexplode_outer("words").alias("position", "word")).withColumn("term", _term("words", "position", span))
    last = F.coalesce(F.col("position") == F.size("words") - 1, F.lit(True))
    # Only these narrow rows meet the terms, not the documents' words.
    narrow = placed.select("doc_id", *DOCUMENT, "position", "term", F.xxhash64("term").alias("term_hash"), F.when(last, F.size("words")).alias("n_words"))
    return (
        narrow.join(broadcast_if_small(known), "term_hash", "left")
        .where(F.col("known") | F.col("n_words").isNotNull())
        .select("doc_id", *DOCUMENT, "position", F.when(F.col("known"), F.col("term")).alias("term"), "n_words")
    )


def matches(index: DataFrame, terms: DataFrame, span: int, window: int = WINDOW, near: float = NEAR) -> DataFrame:
    """Exact and near matches of benchmark items: ``key, check, item_id, first, last, exact``.

    An exact match is a run of words, long enough to hold a whole window,
    that stands in both texts. A near match has at least the share ``near`` of
    some window's terms at their places, but no whole window.
    """
    lists = index.where(F.col("term").isNotNull()).select(*DOCUMENT, "position", "term")
    sizes = lists.groupBy("term").agg(F.count(F.lit(1)).alias("size"))
    sized = terms.join(sizes, "term", "left").withColumn("size", F.coalesce("size", F.lit(0)))
    # The rarest terms of each window, one more than a near match may lack; windows are named by their first term.
    ahead = W.partitionBy("item").orderBy("offset")
    ends = F.collect_list(F.struct("size", "offset", "term")).over(ahead.rowsBetween(0, window - 1))
    rarest = (
        sized.withColumn("window", F.slice(ends, 1, F.col("needed")))
        .where(F.size("window") == F.col("needed"))
        .select("item", "needed", F.explode(F.slice(F.array_sort("window"), 1, F.col("needed") - F.ceil(near * F.col("needed")).cast("int") + 1)).alias("rarest"))
        .where("rarest.size > 0")
        .select("item", "needed", "rarest.offset", "rarest.term")
        .distinct()
    )
    starts = (
        lists.join(broadcast_if_small(rarest), "term")
        .select(*DOCUMENT, "item", (F.col("position") - F.col("offset")).alias("shift"), F.explode(F.sequence(F.greatest(F.lit(0), F.col("offset") - F.col("needed") + 1), F.col("offset") + F.col("needed") - 1)).alias("offset"))
        .distinct()
    )
    expected = starts.join(broadcast_if_small(terms), ["item", "offset"]).withColumn("position", F.col("shift") + F.col("offset"))
    present = expected.join(lists, [*DOCUMENT, "position", "term"], "left_semi")
    place = [*DOCUMENT, "item", "item_id", "needed", "shift"]
    along = W.partitionBy(*place).orderBy("offset")
    present = present.withColumn("run", F.col("offset") - F.row_number().over(along)).withColumn("within", F.count(F.lit(1)).over(along.rangeBetween(span - window, 0)))
    runs = present.groupBy(*place, "run").agg(F.min("position").alias("first"), (F.max("position") + span - 1).alias("last"), F.count(F.lit(1)).alias("length"), F.max("within").alias("within"))
    exact = runs.where(F.col("length") >= F.col("needed")).select(*DOCUMENT, "item_id", "first", "last", F.lit(True).alias("exact"))
    close = (
        runs.groupBy(*place)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("length").alias("longest"), F.max("within").alias("within"))
        .where((F.col("longest") < F.col("needed")) & (F.col("within") >= near * F.col("needed")))
    )
    return exact.unionByName(close.select(*DOCUMENT, "item_id", "first", "last", F.lit(False).alias("exact")))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = 20) -> DataFrame:
    """What each document shares with a benchmark.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. One row comes back per document row:
    ``n_words``, ``n_hit`` (words inside an occurrence of any window of
    ``window`` item words), ``items`` (sorted ids of the items with such
    windows), ``n_near`` (items that only come close) and ``contaminated``: at
    least one word in ``one_in`` is hit. Null and empty texts have no words
    and are clean; so is everything when the benchmark is empty. Repeated rows
    each get the same answer. Items without an id count as one with an empty id.
    """
    found, counts = None, None
    for span in (2, 1):
        terms = item_terms(benchmark, span, window)
        if span == 1 and terms.isEmpty():
            continue
        index = stored(postings(docs, terms, span))
        if span == 2:
            counts = index.where(F.col("n_words").isNotNull()).select("doc_id", *DOCUMENT, "n_words")
        part = matches(index, terms, span, window)
        found = part if found is None else found.unionByName(part)
    found = stored(found)
    exact = found.where("exact")
    hit = exact.select(*DOCUMENT, F.explode(F.sequence("first", "last")).alias("position")).distinct().groupBy(*DOCUMENT).agg(F.count(F.lit(1)).alias("n_hit"))
    items = found.groupBy(*DOCUMENT, "item_id").agg(F.max("exact").alias("exact")).groupBy(*DOCUMENT).agg(
        F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item_id")))).alias("items"), F.count_if(~F.col("exact")).alias("n_near")
    )
    answer = broadcast_if_small(items.join(hit, DOCUMENT, "left"), 100_000)
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counts.join(answer, DOCUMENT, "left").select(
        "doc_id",
        *DOCUMENT,
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )
