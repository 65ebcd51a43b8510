"""Winnowed fingerprints of texts, in column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicflow.llm.ranges import dealt, with_neighbours
from civicflow.session import read_table

GRAM_WORDS = 5
#: K-grams in a window, a power of two. Texts that share 20 words in a row share a selected k-gram.
WINDOW = 16
_PLACES = 2**28 - 1  # words that a position can count; a text of that many does not fit in a row


def with_fingerprint(rows: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``name``: the selected k-grams of a text as structs of ``hash`` and ``at``, the
    k-gram's first word.

    Of each window of k-grams the one with the least hash is selected, the rightmost of
    equal ones. A text of fewer words than a k-gram has one k-gram; without words, none.
    Each step is its own projection, so no step is computed twice.
    """
    words, grams, keys = (f"_{name}_{part}" for part in ("words", "grams", "keys"))
    own = rows.columns
    rows = rows.withColumn(words, F.filter(F.split(text_col, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    # a hash of each k-gram; words beyond the end are NULL, which the hash skips
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - GRAM_WORDS, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn(grams, F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(GRAM_WORDS)))))
    # the upper bits of the hash, then the position counted down: the minimum is the rightmost of equal hashes
    rows = rows.withColumn(keys, F.transform(grams, lambda h, i: h.bitwiseAND(F.lit(~_PLACES)).bitwiseOR((F.lit(_PLACES) - i).cast("long"))))
    span = 1
    while span < WINDOW:  # minima over 2, 4, ... k-grams
        rows = rows.withColumn(f"{keys}{span}", F.zip_with(keys, F.slice(keys, span + 1, F.greatest(F.size(keys), F.lit(1))), lambda a, b: F.least(a, b)))
        keys, span = f"{keys}{span}", 2 * span
    chosen = F.array_distinct(F.slice(keys, 1, F.greatest(F.size(keys) - WINDOW + 1, F.lit(1))))
    at = lambda key: (F.lit(_PLACES) - key.bitwiseAND(F.lit(_PLACES))).cast("int")
    return rows.withColumn(name, F.transform(chosen, lambda key: F.struct(F.get(grams, at(key)).alias("hash"), at(key).alias("at")))).select(*own, name)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as ``position:hash`` items."""
    return F.array_join(F.transform(fingerprint, lambda g: F.concat(g["at"].cast("string"), F.lit(":"), F.lower(F.hex(g["hash"])))), " ")


def likeness(a: str, b: str) -> Column:
    """The share of common hashes among all that either fingerprint has; 1 if both have none."""
    every = F.size(F.array_union(F.col(a)["hash"], F.col(b)["hash"]))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(F.col(a)["hash"], F.col(b)["hash"])) / every)


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and its edited form, whose last half gives way to the
    beginning of the next document, and compare them.

    The next document is the one with the next id, or the first after the last; rows that
    share an id follow each other by text, and rows without one come last. NULL texts
    count as empty. Texts move once, in ranges of ids.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("place"))
    rows = dealt(with_fingerprint(with_neighbours(rows, "place", ring=True).where("guest >= 0"), "text", "own"))
    order = Window.partitionBy("part").orderBy("guest", "place", "text")
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    rows = (rows.withColumns({"next_text": F.lead("text").over(order), "next_own": F.lead("own").over(order)}).where("guest = 0")
            .withColumn("edited", F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))))
    return with_fingerprint(rows, "edited", "changed").select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next_own").alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
