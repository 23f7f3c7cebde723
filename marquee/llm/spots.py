"""Document fingerprints from what follows common words.

A common word anchors a chain of the content words after it, and a document is the set of its chains. Menus, tables
and lists have few common words, so running text decides. Ends of sentences, lines and table cells are anchors as
well, which gives short texts and languages without a word in the list some chains.

``similar_groups`` finds all documents whose sets are alike without comparing all of them. Sets are dealt by size,
so that only neighbouring sizes meet, and by their rarest chains, one of which any two similar sets share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import connected_components
from marquee.operators.ranking import bucket_of, split_keys
from marquee.session import checkpoint_root

# Frequent function words of English, German, French and Spanish.
ANCHORS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "for", "with",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ein", "eine",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "que",
    "el", "los", "las", "del", "por", "con", "y",
)
BREAK = "¶"


def chains(text: Column, anchors: Sequence[str] = ANCHORS, length: int = 3) -> Column:
    """Sorted hashes (32-bit) of the different chains: an anchor and up to ``length`` content words after it.

    A chain ends before the next anchor. A text without a letter or digit has none.
    """
    marked = F.regexp_replace(F.lower(text), r"[\n.!?|]+", f" {BREAK} ")
    plain = F.regexp_replace(marked, rf"[^\p{{L}}\p{{N}}{BREAK}]+", " ")
    starts = "|".join([*anchors, BREAK])
    parts = F.split(F.concat(F.lit(f"{BREAK} "), plain), rf" +(?=(?:{starts})(?: |$))")
    held = F.filter(F.transform(parts, lambda part: F.substring_index(F.trim(part), " ", 1 + length)), lambda part: part.contains(" "))
    return F.array_sort(F.array_distinct(F.transform(held, lambda part: F.hash(part))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two chain sets; two empty sets are alike."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def as_text(chain_set: Column) -> Column:
    """A chain set as text: eight hexadecimal digits a chain, in order."""
    return F.array_join(F.transform(chain_set, lambda h: F.lower(F.right(F.concat(F.lit("0000000"), F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF))), F.lit(8)))), "")


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, next_text``: each document with the text of the next smaller id; the smallest id's is the largest's.

    Ids are dealt into ranges by fixed keys. Each range also gets a copy of the row that follows its last one, so
    that no row needs another range. Null texts count as empty, a null id as the smallest. Rows with equal ids
    follow each other in order of their texts' hashes.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("place")
    )
    keys = split_keys(rows.select("place"), ["place"])
    dealt = rows.withColumn("range", bucket_of(["place"], keys))
    heads = sorted((r["range"], r["head"]) for r in dealt.groupBy("range").agg(F.max("place").alias("head")).collect())
    if not heads:
        return rows.select("doc_id", "text", F.col("text").alias("next_text"))
    before = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    target = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    guests = rows.where(F.col("place").isin(list(before))).withColumn("range", target[F.col("place")])
    first = Window.partitionBy("range").orderBy(F.xxhash64("text"), "text")
    guests = guests.withColumn("turn", F.row_number().over(first)).where("turn = 1").drop("turn").withColumn("guest", F.lit(1))
    order = Window.partitionBy("range").orderBy("guest", F.desc("place"), F.xxhash64("text"), "text")
    every = dealt.withColumn("guest", F.lit(0)).unionByName(guests)
    return every.withColumn("next_text", F.lead("text").over(order)).where("guest = 0").select("doc_id", "text", "next_text")


def _alike(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those of the pairs ``a, b`` of set keys whose Jaccard similarity is at least ``least``."""
    first, second = (sets.select(F.col("key").alias(k), F.col("set").alias(f"set_{k}")) for k in "ab")
    return pairs.distinct().join(first, "a").join(second, "b").where(likeness(F.col("set_a"), F.col("set_b")) >= least).select("a", "b")


def similar_groups(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_chains, group_id``: for every document the smallest id it reaches through similar chain sets.

    Two documents are linked if the Jaccard similarity of their sets is at least ``least`` (above 0, below 1). Equal
    sets are one node, known by a 64-bit hash, so copies cost nothing; texts without a chain, nulls included, are
    one group. Null ids are only a group's id if it has no other.

    In every bucket of similar size and a shared rare chain all sets are first compared with one of them. What that
    joins isn't compared again: afterwards only sets of different groups meet. So a large family of near copies needs
    about as many comparisons as it has members, and no link between groups is missed.
    """
    checkpoint_root(docs.sparkSession)
    own = docs.select(F.col(id_col).alias("doc_id"), chains(F.coalesce(text_col, F.lit(""))).alias("set"))
    own = own.withColumn("key", F.xxhash64("set")).checkpoint()
    sets = own.groupBy("key").agg(F.first("set").alias("set"))
    held = sets.select("key", F.size("set").alias("n"), F.explode("set").alias("chain"))
    rare = F.row_number().over(Window.partitionBy("key").orderBy("times", "chain"))
    ranked = held.join(held.groupBy("chain").agg(F.count("*").alias("times")), "chain").withColumn("place", rare)
    # Similar sets share one of their first n - least * n + 1 chains; the small number keeps rounding from hiding any.
    marks = ranked.where((F.col("place") <= F.col("n") - F.ceil(least * F.col("n") - 1e-9) + 1) & (F.col("times") > 1))
    band = F.floor(F.log("n") / F.log(F.lit(1 / least)) + 1e-9)
    # Sizes of similar sets lie in one band or in neighbouring ones: each set is also a guest of the next band.
    members = marks.select("chain", "key", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("guest"), band.alias("band"))
    members = members.withColumn("band", F.col("band") + F.col("guest")).checkpoint()
    bucket = ["chain", "band"]
    near = F.least("n_a", "n_b") >= least * F.greatest("n_a", "n_b") - 1e-9

    heads = members.where("guest = 0").groupBy(*bucket).agg(F.min(F.struct("key", "n")).alias("head"))
    met = members.join(heads, bucket).select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("head.key").alias("b"), F.col("head.n").alias("n_b"))
    links = _alike(met.where(near & (F.col("a") != F.col("b"))).select("a", "b"), sets, least).checkpoint()

    joined = connected_components(links).withColumnRenamed("node", "key")
    placed = members.join(joined, "key", "left").withColumn("component", F.coalesce("component", "key"))
    parts = placed.groupBy(*bucket, "component").agg(F.min("guest").alias("guest"))
    one, other = (parts.select(*bucket, F.col("component").alias(f"of_{k}"), F.col("guest").alias(f"guest_{k}")) for k in "ab")
    across = one.join(other, bucket).where("of_a < of_b and guest_a + guest_b < 2").select(*bucket, "of_a", "of_b")
    for k in "ab":
        side = placed.select(*bucket, F.col("component").alias(f"of_{k}"), F.col("key").alias(k), F.col("n").alias(f"n_{k}"), F.col("guest").alias(f"guest_{k}"))
        across = across.join(side, [*bucket, f"of_{k}"])
    more = _alike(across.where(near & (F.col("guest_a") + F.col("guest_b") < 2)).select("a", "b"), sets, least)

    nodes = connected_components(links.unionByName(more)).withColumnRenamed("node", "key")
    named = own.groupBy("key").agg(F.min("doc_id").alias("least_id")).join(nodes, "key", "left").withColumn("component", F.coalesce("component", "key"))
    names = named.groupBy("component").agg(F.min("least_id").alias("group_id"))
    return own.join(named.join(names, "component").select("key", "group_id"), "key").select("doc_id", F.size("set").cast("long").alias("n_chains"), "group_id")
