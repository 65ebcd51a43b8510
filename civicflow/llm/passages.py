"""Repeated passages: texts are cut where their own content says so, and chunks that an
earlier document holds are removed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.text import mix, range_hashes
from civicflow.llm.workers import ship_package
from civicflow.session import read_table

#: Bytes of a chunk at least, and bytes after them until a cut on average.
LEAST_CHUNK, MEAN_MORE = 16, 20
#: Bytes in a row that repeated chunks must cover to be removed. Passages of over 50
#: words reach it without the part of a chunk at either end; common sentences do not.
LEAST_REPEAT = 140
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def cuts(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text begin, and its end. A cut depends only on the 32 bytes
    before it and on the last cut, so an insertion shifts no later chunk for long."""
    gear = _GEAR[data]
    for shift in (1, 2, 4, 8, 16):  # sums over 2, 4, ... 32 bytes, each shifted by its age
        older = gear[:-shift] << np.uint32(shift)
        gear = gear.copy()
        gear[shift:] += older
    out, last = [0], 0
    for at in (np.flatnonzero(gear < np.uint32(2**32 // MEAN_MORE)) + 1).tolist():
        if at - last >= LEAST_CHUNK:
            out.append(last := at)
    if last < len(data):
        out.append(len(data))
    return np.array(out)


def chunks(text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The bytes of a text, its cuts and the digest of each chunk."""
    data = text.encode()
    at = cuts(np.frombuffer(data, np.uint8))
    return data, at, range_hashes(np.frombuffer(data, np.uint8), at[:-1], at[1:]).view(np.int64)


def repeats(text: str, known: np.ndarray) -> list[tuple[int, int]]:
    """The byte ranges of a text that are long runs of chunks in ``known`` or of chunks
    that came earlier in the text."""
    data, at, digests = chunks(text)
    if not len(digests):
        return []
    _, first = np.unique(digests, return_index=True)
    again = np.ones(len(digests), bool)
    again[first] = np.isin(digests[first], known)
    edge = np.diff(np.concatenate(([0], again, [0])))
    spans = []
    for start, end in zip(at[np.flatnonzero(edge == 1)].tolist(), at[np.flatnonzero(edge == -1)].tolist()):
        while end < len(data) and data[end] & 0xC0 == 0x80:  # not within a character
            end -= 1
        while start < end and data[start] & 0xC0 == 0x80:
            start += 1
        if end - start >= LEAST_REPEAT:
            spans.append((start, end))
    return spans


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the passages that a document with a lower id holds, or that
    it held before itself.

    Returns the id, the rest of the text, the removed passages and their characters.
    Documents without repeats keep their text. NULL texts stay NULL. A row without an
    id is compared with no other; rows that share an id count as one document.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            each = [np.unique(chunks(text)[2]) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), list(map(len, each))),
                                "digest": np.concatenate([*each, np.zeros(0, np.int64)])})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, known in zip(batch["text"], batch["known"]):
                spans = repeats(text, np.array([] if known is None else known, np.int64)) if text else []
                if not spans:
                    out.append((text, [], 0))
                    continue
                data, kept, gone, last = text.encode(), [], [], 0
                for start, end in spans:
                    kept.append(data[last:start])
                    gone.append(data[start:end].decode())
                    last = end
                out.append((b"".join([*kept, data[last:]]).decode(), gone, sum(map(len, gone))))
            found = pd.DataFrame(out, columns=["text", "removed", "removed_chars"])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    each = rows.where("doc_id is not null and text != ''").mapInPandas(digests, f"doc_id {kind}, digest long")
    # counts and least ids combine before the shuffle, so a passage in a third of all documents is no hot group
    first = each.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("last > first")
    known = (each.join(first.select("digest", "first"), "digest").where("doc_id > first")
             .groupBy("doc_id").agg(F.collect_set("digest").alias("known")))
    return (rows.join(known, "doc_id", "left")
            .mapInPandas(cut, f"doc_id {kind}, text string, removed array<string>, removed_chars long"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages that an earlier document holds."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
