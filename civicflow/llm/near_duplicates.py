"""Near-duplicate documents: consistent weighted sampling over TF-IDF shingles, banded,
each candidate verified by its weighted Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.components import components
from civicflow.llm.text import mix, shingles
from civicflow.llm.workers import ship_package
from civicflow.llm.tables import stored
from civicflow.session import read_table

SIMILARITY = 0.8
#: Two texts with a similarity of 0.8 share a band with a probability of over 99.98 %.
BANDS, ROWS = 12, 3
#: Cells of a sketch, and how far its estimate may lie under a pair's similarity: five times its usual error.
CELLS, SLACK = 512, 0.1
#: A sketch samples the weight of a shingle once in each such step; all weights are over twice as high.
STEP = 0.25
#: Texts, and characters of them, that a task compares with as many others.
BLOCK, BLOCK_CHARS = 2048, 1 << 24
#: Document frequencies are counted in this many hashed buckets, whatever the input.
FREQUENCY_BUCKETS = 1 << 17
#: Shingles in a smaller share of documents all weigh the same. The buckets' overlap stays below it.
RARE_SHARE = 0.01


def _bucket(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(47)).astype(np.int64)


def shingle_weights(rows: DataFrame) -> np.ndarray:
    """The inverse document frequency of each bucket of shingles, over all rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, texts = np.zeros(FREQUENCY_BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                total[np.unique(_bucket(shingles(text.encode())))] += 1
            texts += len(batch)
        own = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": np.append(own, -1), "n": np.append(total[own], texts)})

    found = rows.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    share = np.zeros(FREQUENCY_BUCKETS)
    texts = max(int(found.loc[found["bucket"] < 0, "n"].sum()), 1)
    own = found[found["bucket"] >= 0]
    share[own["bucket"]] = own["n"] / texts
    return np.log1p(1 / np.maximum(share, RARE_SHARE)).astype(np.float32)


def weighted(text: str, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text in order, and their TF-IDF weights."""
    found, times = np.unique(shingles(text.encode()), return_counts=True)
    return found, times.astype(np.float32) * weights[_bucket(found)]


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard: the sum of the lower weights over the sum of the higher ones."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum(dtype=float))
    return shared / (float(a[1].sum(dtype=float)) + float(b[1].sum(dtype=float)) - shared)


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Two columns of draws between 0 and 1 from 64-bit hashes."""
    return ((bits.view(np.int32).reshape(-1, 2) & 0x7FFFFFFF).astype(np.float32) + np.float32(.5)) * np.float32(2**-31)


def signatures(found: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Band values of several texts, whose shingles begin at ``starts``: improved
    consistent weighted sampling, with Gamma(2, 1) and uniform draws from hashes."""
    log_weight = np.log(weight)
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(found))))
    out = np.zeros((len(starts), BANDS), np.uint64)
    for k in range(BANDS * ROWS):
        x = mix(found + np.uint64((k + 1) * 0xD1B54A32D192ED03 % 2**64))
        y = x * np.uint64(0xFF51AFD7ED558CCD)
        y ^= y >> np.uint64(32)
        u, v = _uniform(x), _uniform(y)
        r = -np.log(u[:, 0] * u[:, 1])
        beta = ((y * np.uint64(0xC4CEB9FE1A85EC53)) >> np.uint64(33)).view(np.int64).astype(np.float32) * np.float32(2**-31)
        step = np.floor(log_weight / r + beta)
        value = np.log(-np.log(v[:, 0] * v[:, 1])) - r * (step - beta + 1)
        least = np.flatnonzero(value == np.minimum.reduceat(value, starts)[owner])
        first = least[np.searchsorted(owner[least], np.arange(len(starts)))]
        drawn = mix(found[first] + step[first].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        out[:, k // ROWS] = mix(out[:, k // ROWS] + drawn)
    return out.view(np.int64)


def sketch(found: np.ndarray, weight: np.ndarray) -> bytes:
    """One byte of the least sample in each of ``CELLS`` equal ranges of hashes; 0: none.

    Each shingle has a sample at a random height within each ``STEP`` of its weight. Two
    texts share those below the lower of their weights, so sketches are as alike as the
    texts by their weighted similarity.
    """
    ends = np.cumsum(np.ceil(weight / STEP).astype(np.int64))
    least = np.full(CELLS, 2**64 - 1, np.uint64)
    for start in range(0, int(ends[-1]), 1 << 20):  # a long text in parts
        at = np.arange(start, min(start + (1 << 20), int(ends[-1])))
        owner = np.searchsorted(ends, at, "right")
        level = at - np.where(owner > 0, ends[owner - 1], 0)
        drawn = mix(found[owner] + (level + 1).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
        height = (level + (drawn & np.uint64(0xFFFFFFFF)).astype(float) * 2**-32) * STEP
        drawn = drawn[height < weight[owner]]
        np.minimum.at(least, (drawn >> np.uint64(55)).astype(np.int64), drawn)
    return np.where(least == 2**64 - 1, 0, 1 + mix(least) % np.uint64(255)).astype(np.uint8).tobytes()


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike the texts of two (broadcast) arrays of sketches are, from 0 to 1."""
    filled = (a != 0) | (b != 0)
    return ((a == b) & filled).sum(-1) / np.maximum(filled.sum(-1), 1)


def _sign(rows: DataFrame, weights) -> DataFrame:
    """A digest and the band values of each text; texts without words have no bands."""
    kind = rows.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bands: list = [[] for _ in range(len(batch))]
            held, size = [], 0

            def flush():
                if held:
                    starts = np.cumsum([0, *(len(f) for _, (f, _) in held)])[:-1]
                    values = signatures(np.concatenate([f for _, (f, _) in held]), np.concatenate([w for _, (_, w) in held]), starts)
                    for (at, _), own in zip(held, values):
                        bands[at] = own.tolist()
                held.clear()

            for at, text in enumerate(batch["text"]):
                each = weighted(text, weights.value)
                if len(each[0]):
                    held.append((at, each))
                    size += len(each[0])
                if size > 20_000:  # few enough to stay in the processor's cache
                    flush()
                    size = 0
            flush()
            out = batch.drop(columns="text")
            out["bands"] = bands
            yield out

    # 96 bits tell texts apart
    return rows.withColumns({"h1": F.xxhash64("text"), "h2": F.hash("text")}).mapInPandas(
        sign, f"doc_id {kind}, h1 long, h2 int, bands array<long>")


def _sketched(texts: DataFrame, weights) -> DataFrame:
    """The texts with their sketches."""
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(sketch=[sketch(*weighted(text, weights.value)) for text in batch["text"]])

    return texts.select("doc", "text").mapInPandas(draw, f"doc {texts.schema['doc'].dataType.simpleString()}, text string, sketch binary")


def _verified(pairs: DataFrame, texts: DataFrame, weights, least: float) -> DataFrame:
    """The pairs ``doc`` and ``head`` whose texts are similar enough."""
    kind = pairs.schema["doc"].dataType.simpleString()

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head, one = None, None
        for batch in batches:
            good = []
            for row in batch.itertuples(index=False):
                if row.head != head:
                    head, one = row.head, weighted(row.head_text, weights.value)
                good.append(similarity(weighted(row.text, weights.value), one) >= least)
            yield batch.loc[good, ["doc", "head"]]

    heads = texts.select(F.col("doc").alias("head"), F.col("text").alias("head_text"))
    return pairs.join(texts, "doc").join(heads, "head").select("doc", "head", "text", "head_text").mapInPandas(verify, f"doc {kind}, head {kind}")


def _apart(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """The buckets that hold texts of several classes, as far as ``links`` joins them:
    each text with its class (``star``), and whether it ``waits`` to be compared with the
    rest of the bucket. All do but those of the bucket's largest class."""
    key = ["band", "value"]
    classes = components(links.toDF("a", "b")).toDF("doc", "star")
    members = stored(buckets.select(*key, "doc").join(classes, "doc", "left").select(*key, "doc", F.coalesce("star", "doc").alias("star")), "buckets")
    main = members.groupBy(*key, "star").count().groupBy(key).agg(F.max(F.struct("count", "star"))["star"].alias("main"), F.count("*").alias("stars"))
    return members.join(main.where("stars > 1"), key).select(*key, "doc", "star", (F.col("star") != F.col("main")).alias("waits"))


def _joined(members: DataFrame, weights, least: float) -> DataFrame:
    """Links ``doc`` and ``head`` that join the classes (``star``) of each bucket wherever
    any of their texts are similar enough, one link for each join.

    Each waiting text meets all texts of its bucket, which large buckets deal out in blocks
    against blocks. A task verifies the pairs of its two blocks that look alike by their
    sketches, the most alike first, and skips those whose classes it has already joined. So
    it sends on fewer links than it has texts, however many pairs are alike.
    """
    key = ["band", "value"]
    blocks = lambda rows, name: rows.groupBy(key).agg(F.greatest(
        F.ceil(F.count("*") / BLOCK), F.ceil(F.sum(F.length("text")) / BLOCK_CHARS)).cast("int").alias(name))
    waiting = members.where("waits")
    sizes = blocks(waiting, "w").join(blocks(members, "m"), key)
    side = lambda rows, own, other, mine: rows.join(sizes, key).select(
        *key, "doc", "star", "sketch", "text", F.lit(mine).alias("waits"), F.pmod(F.xxhash64("doc"), F.col(own)).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))
    rows = side(waiting, "w", "m", True).unionByName(side(members, "m", "w", False))
    rows = rows.withColumn("cell", F.xxhash64(*key, "w", "m"))
    kind = members.schema["doc"].dataType.simpleString()

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        star = pd.factorize(cell["star"])[0]
        docs, texts, waits = cell["doc"].tolist(), cell["text"].tolist(), cell["waits"].to_numpy()
        sketches = np.frombuffer(b"".join(cell["sketch"]), np.uint8).reshape(-1, CELLS)
        a, b = np.flatnonzero(waits), np.flatnonzero(~waits)
        theirs, known, found = sketches[b], {}, []

        def own(at: int) -> tuple:
            if docs[at] not in known:
                known[docs[at]] = weighted(texts[at], weights.value)
            return known[docs[at]]

        for i in a:
            rest = np.flatnonzero(star[b] != star[i])
            if not len(rest):
                continue
            like = estimate(sketches[i], theirs[rest])
            near = np.flatnonzero(like >= least - SLACK)
            near = b[rest[near[np.argsort(-like[near], kind="stable")]]]
            while len(near):
                j, near = near[0], near[1:]
                if similarity(own(i), own(j)) >= least:
                    found.append((docs[i], docs[j]))
                    star[star == star[j]] = star[i]
                    near = near[star[near] != star[i]]
        return pd.DataFrame(found, columns=["doc", "head"])

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.DataFrame] = []  # of a cell that may go on in the next batch
        for batch in batches:  # sorted by cell
            starts = [0, *(np.flatnonzero(np.diff(batch["cell"].to_numpy())) + 1), len(batch)]
            for start, end in zip(starts, starts[1:]):
                part = batch.iloc[start:end]
                if parts and parts[0]["cell"].iat[0] != part["cell"].iat[0]:
                    yield link(pd.concat(parts, ignore_index=True))
                    parts = []
                parts.append(part)
        if parts:
            yield link(pd.concat(parts, ignore_index=True))

    return (rows.repartition("cell").sortWithinPartitions("cell").select("cell", "doc", "star", "sketch", "text", "waits")
            .mapInPandas(join, f"doc {kind}, head {kind}"))


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with ``class_id``, the lowest id among the documents that it is
    linked to, in any number of steps, by equal texts or a similarity of ``least``.

    Equal texts are merged first. In each band's bucket one text, the one that shares
    most buckets with others, is compared with the rest. Those that differ elect the next
    one as long as that links a tenth of them. Where a bucket still holds several classes,
    all texts but those of the largest are then compared with all of the bucket, until its
    classes are joined or differ. So no bucket is paired out, and none is cut. NULL,
    empty and blank texts equal each other if their characters do. Rows without an id
    are left out; rows that share an id share a class.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    weights = spark.sparkContext.broadcast(shingle_weights(rows))
    signed = stored(_sign(rows, weights), "signatures")
    distinct = signed.groupBy("h1", "h2").agg(F.min("doc_id").alias("doc"), F.any_value("bands").alias("bands"))

    buckets = distinct.select("doc", F.posexplode("bands").alias("band", "value"))
    sizes = buckets.groupBy("band", "value").count().where("count > 1")
    buckets = stored(buckets.join(sizes, ["band", "value"]), "buckets")
    central = buckets.groupBy("doc").agg(F.sum("count").alias("rank"))
    waiting = stored(buckets.drop("count").join(central, "doc"), "buckets")
    texts = stored(rows.join(central.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min("text").alias("text")).withColumnRenamed("doc_id", "doc"), "candidate-texts")

    links, left = None, waiting.count()
    while True:
        heads = waiting.groupBy("band", "value").agg(F.max(F.struct("rank", (-F.col("doc")).alias("low"))).alias("head")).select(
            "band", "value", (-F.col("head.low")).alias("head"))
        tried = waiting.join(heads, ["band", "value"]).where("doc <> head")
        found = stored(_verified(tried.select("doc", "head").distinct(), texts, weights, least), "links")
        links = found if links is None else links.union(found)
        waiting = stored(tried.join(found, ["doc", "head"], "left_anti").select("doc", "band", "value", "rank"), "buckets")
        before, left = left, waiting.count()
        if left > 0.9 * before or not left or found.isEmpty():
            break
    members = stored(_apart(buckets, links), "buckets")
    sketches = stored(_sketched(texts.join(members.select("doc").distinct(), "doc", "left_semi"), weights), "sketches")
    links = links.union(stored(_joined(members.join(sketches, "doc"), weights, least), "links"))

    # equal texts hang on the lowest id among them; rows that share an id link their texts
    own = signed.join(distinct.select("h1", "h2", "doc"), ["h1", "h2"]).select("doc_id", "doc").distinct()
    classes = components(links.toDF("a", "b").union(own.select(F.col("doc_id").alias("a"), F.col("doc").alias("b"))))
    return signed.select("doc_id").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id"))


def one_of_each(docs: DataFrame, least: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the lowest id of each class, once each, and the rows
    without an id. Of rows that share an id, the one whose text comes first stays."""
    kept = near_duplicate_classes(docs, least, id_col, text_col).where("doc_id = class_id").select(F.col("doc_id").alias(id_col)).distinct()
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    place = F.struct(F.col(text_col), F.xxhash64(row))
    once = docs.join(kept, id_col, "left_semi").groupBy(id_col).agg(F.min_by(row, place).alias("row")).select("row.*")
    return once.union(docs.where(F.col(id_col).isNull()))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their near-duplicate class."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
