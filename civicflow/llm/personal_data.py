"""Personal data: identifiers by their form, then the terms that give them away."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.tables import join_members, stored
from civicflow.session import read_table

#: A term goes where it holds this share of the information in an identifier ...
DISCLOSURE = 0.75
#: ... and stands beside so many words that most of the identifier's texts don't have there.
NEIGHBOURS = 4

# Each pattern begins only where a match can, and never gives back what it took, so that
# long runs of digits or letters are read once. \G is the end of the match before.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # a whole run of digits with single blanks or hyphens between them, if it has 13 to 19
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text with a match holds at least; cheaper to look for.
HINTS = {"email": r"@[A-Za-z0-9-]++\.[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
         "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9][\x20().0-9-]"}


def _valid(kind: str, found: Column) -> Column:
    """Whether a match is an identifier: parts of an address, check digit, number of digits."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        places = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d >= "5", 9).otherwise(0)))
        return F.aggregate(places, F.lit(0), lambda total, d: total + d) % 10 == 0
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _parts(text: Column, pattern: Column, hint: Column) -> Column:
    """The matches of ``pattern`` in order, each with the text since the one before."""
    whole = F.concat(F.lit(r"(?s)\G(.*?)("), pattern, F.lit(")"))
    pairs = F.arrays_zip(F.regexp_extract_all(text, whole, F.lit(1)).alias("gap"), F.regexp_extract_all(text, whole, F.lit(2)).alias("found"))
    return F.when(hint, pairs).otherwise(F.array().cast("array<struct<gap:string,found:string>>"))


def _spans(parts: Column, kind: str) -> Column:
    """Where the valid matches lie, in code points, the end exclusive."""
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    start = lambda done, p: done["at"] + F.char_length(p["gap"])
    end = lambda done, p: start(done, p) + F.char_length(p["found"])
    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), lambda done, p: F.struct(
        end(done, p).alias("at"),
        F.when(_valid(kind, p["found"]), F.array_append(done["spans"], F.struct(
            F.lit(kind).alias("kind"), start(done, p).alias("start"), end(done, p).alias("end"), p["found"].alias("value"))))
        .otherwise(done["spans"]).alias("spans")))
    return F.when(F.size(parts) > 0, placed["spans"]).otherwise(empty)


def with_identifiers(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """Add an array of spans for each kind of identifier, under the kind's name."""
    rows = rows.withColumns({f"_{k}": _parts(F.col(text_col), F.lit(p), F.col(text_col).rlike(HINTS[k])) for k, p in PATTERNS.items()})
    return rows.withColumns({k: _spans(F.col(f"_{k}"), k) for k in PATTERNS}).drop(*(f"_{k}" for k in PATTERNS))


def _masked(text: Column, parts: Column, kind: str, label: str) -> Column:
    """``text`` with its valid matches replaced by ``label``."""
    done = F.array_join(F.transform(parts, lambda p: F.concat(p["gap"], F.when(_valid(kind, p["found"]), F.lit(label)).otherwise(p["found"]))), "")
    read = F.aggregate(parts, F.lit(0), lambda n, p: n + F.char_length(p["gap"]) + F.char_length(p["found"]))
    return F.when(F.size(parts) > 0, F.concat(done, F.substring(text, read + 1, F.char_length(text)))).otherwise(text)


def _generalised(rows: DataFrame, col: str, label: Callable[[str], str]) -> DataFrame:
    """``rows`` with the identifiers in ``col`` replaced by the label of their kind."""
    for kind, pattern in PATTERNS.items():
        rows = rows.withColumn("_parts", _parts(F.col(col), F.lit(pattern), F.col(col).rlike(HINTS[kind])))
        rows = rows.withColumn(col, _masked(F.col(col), F.col("_parts"), kind, label(kind)))
    return rows.drop("_parts")


def _words(text: str) -> Column:
    return F.split(F.lower(text), r"[^\p{L}]+")


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The terms that give an identifier away, as a pattern for each text (``digest``) that
    holds the identifier.

    ``docs`` has the ``text`` of every document. ``found`` has each distinct text with identifiers
    (``entities``), its number of ``copies``, and the text without the identifiers (``rest``).

    For a term t and an identifier e that share documents, wherever they stand in them,
    the pointwise mutual information of t and e over all documents is set against the
    information in e. An identifier in all documents has none. Terms that share a single
    text with e, or mostly stand beside the same words, as in copies of one text, tell
    nothing.

    A term in too many documents can't reach the threshold with any identifier, so only rare
    ones are paired with identifiers; and identifiers that stand in the same texts count as one.
    """
    every = docs.count()
    each = found.select("digest", "copies", F.explode("entities").alias("entity"))
    known = each.groupBy("entity").agg(F.sum("copies").alias("with_entity"), F.bit_xor(F.xxhash64("digest")).alias("where")).where(
        (F.col("with_entity") > 1) & (F.col("with_entity") < every))
    same = known.groupBy("with_entity", "where").agg(F.min("entity").alias("group"))
    known = known.join(same, ["with_entity", "where"]).select("entity", "group", "with_entity")
    held = stored(each.join(known, "entity").select("digest", "copies", "group", "with_entity").distinct(), "known-identifiers")

    # the highest document frequency of a term that shares all its documents with e, or as many as it may
    most = F.pow("with_entity", F.lit(DISCLOSURE)) * F.pow(F.lit(float(max(every, 1))), F.lit(1 - DISCLOSURE)) + 1e-6
    highest = held.agg(F.max(most)).first()[0] or 0.0
    counts = docs.select(F.explode(F.array_distinct(_words("text"))).alias("term")).groupBy(F.xxhash64("term").alias("hash")).agg(
        F.count("*").alias("with_term")).where(F.col("with_term").between(2, highest))
    words = found.join(held.select("digest").distinct(), "digest", "left_semi").withColumn("words", _words("rest")).select(
        "digest", "words", F.posexplode("words").alias("i", "term")).where("term <> ''")
    beside = F.array(*(F.xxhash64(F.coalesce(F.get("words", F.col("i") + step), F.lit("")), F.lit(step)) for step in (-1, 1)))
    words = words.select("digest", "term", F.explode(beside).alias("beside"), F.xxhash64("term").alias("hash"))
    rare = stored(words.join(counts, "hash").select("digest", "term", "with_term", "beside").distinct(), "rare-terms")

    # terms and identifiers meet outside the identifier's longest text first; that one is only asked for the
    # pairs found elsewhere, so a long text doesn't pair all of its terms with all of its identifiers
    sizes = rare.groupBy("digest").agg(F.count("*").alias("size"))
    longest = stored(held.join(sizes, "digest").groupBy("group").agg(
        F.max(F.struct("size", "digest", "copies")).alias("longest"), F.count("*").alias("members")), "longest-texts")
    terms = rare.select("digest", "term", "with_term").distinct()
    pair = ["group", "term", "with_term", "with_entity"]
    elsewhere = stored(join_members(held, longest, ["group"], "members").where(F.col("digest") != F.col("longest.digest"))
                       .join(terms, "digest").where(F.col("with_term") <= most).select(*pair, "digest", "copies", "longest"), "term-pairs")
    there = elsewhere.select(*pair, "longest.digest", "longest.copies").distinct().join(terms.select("digest", "term"), ["digest", "term"])
    pairs = elsewhere.drop("longest").unionByName(there)

    both = pairs.groupBy(pair).agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts")).where("texts > 1")
    lost = F.log(F.col("with_term") / F.col("with_both")) / F.log(every / F.col("with_entity"))
    near = stored(both.where(1 - lost >= DISCLOSURE - 1e-9).select("group", "term", "texts"), "near-terms")
    beside = pairs.select("group", "term", "digest").join(near, ["group", "term"]).join(rare.select("digest", "term", "beside"), ["digest", "term"])
    # neighbours in most of the texts are those of copies
    own = beside.groupBy("group", "term", "texts", "beside").count().where(2 * F.col("count") <= F.col("texts"))
    reveal = own.groupBy("group", "term").count().where(F.col("count") >= NEIGHBOURS)
    return (held.join(reveal, "group").groupBy("digest")
            .agg(F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.sort_array(F.collect_set("term")), "|"), F.lit(r")(?!\p{L})")).alias("terms")))


def _with_terms(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The identifiers of each row's ``text``, and the patterns of revealing terms by ``digest``."""
    found = with_identifiers(rows)
    entities = F.array_distinct(F.transform(F.concat(*PATTERNS), lambda s: F.sha2(s["value"], 256)))
    each = found.select("digest", "text", entities.alias("entities")).where(F.size("entities") > 0)
    each = each.groupBy("digest").agg(F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("text").alias("rest"))
    return found, stored(revealing_terms(rows, stored(_generalised(each, "rest", lambda kind: "|"), "identifiers")), "revealing-terms")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and places of identifiers in each text, and of terms that give them away.

    NULL texts count as empty. Each row gives one row, with or without an id.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    found, terms = _with_terms(rows)
    item = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    base = F.array_join(F.transform(F.concat(*PATTERNS), item), ",")
    places = F.transform(F.concat(*PATTERNS), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    found = found.select("doc_id", "digest", *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS), base.alias("base"), places.alias("places"))
    held = rows.select("digest", "text").join(terms, "digest").dropDuplicates(["digest"]).withColumn("parts", _parts(F.col("text"), F.col("terms"), F.lit(True)))
    held = held.select("digest", _spans(F.col("parts"), "term").alias("more"))
    # a name within an e-mail address is part of the address
    outside = F.filter("more", lambda s: ~F.exists("places", lambda p: (p["start"] <= s["start"]) & (s["end"] <= p["end"])))
    return found.join(held, "digest", "left").select(
        "doc_id", *(f"n_{k}" for k in PATTERNS), F.sha2("base", 256).alias("base_sha256"),
        F.concat_ws(",", F.nullif("base", F.lit("")), F.nullif(F.array_join(F.transform(outside, item), ","), F.lit(""))).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with identifiers generalised to their kind and revealing terms removed
    from the text. Every row and column stays, whatever its name; NULL texts stay NULL."""
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text_col).alias("text"))
    _, terms = _with_terms(rows.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text")))
    rows = rows.withColumn("digest", F.xxhash64("text")).join(terms, "digest", "left")
    rows = _generalised(rows, "text", lambda kind: f"[{kind.upper()}]")
    labels = F.lit(r"(\[(?:" + "|".join(PATTERNS).upper() + r")\])|")  # these stay, whatever the terms
    text = F.when(F.col("terms").isNull(), F.col("text")).otherwise(F.regexp_replace("text", F.concat(labels, "terms"), F.lit("$1")))
    return rows.select(*(text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))
