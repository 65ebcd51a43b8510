"""Alignment of two tokenizers on the same texts: token intervals over bytes, coalesced
into the smallest groups that both cut alike, and how often the corpus links two ids."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.tables import stored
from civicflow.llm.workers import ship_package
from civicflow.session import read_table

#: Distinct words that a worker remembers; the memory is emptied when full.
REMEMBERED = 500_000
#: Longer words aren't remembered.
LONGEST = 64
#: Links of the documents whose pairs of ids are counted together before a shuffle.
CHUNK_LINKS = 2_000_000
# A word with the white space before it. It begins at a space after another character, where
# both tokenizers begin a token, or at the start of the text. A last space is no word of its own.
_WORD = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*(?: \Z)?")


def coalesced(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Align two cuts of the same bytes, given where their tokens end.

    All tokens are sorted by their start. A group begins where a start reaches the highest
    end so far. Returns the first token of each group in either cut, and the pairs of
    tokens whose intervals overlap, in the order of the first cut.
    """
    a_starts, b_starts = (np.concatenate([[0], ends[:-1]]) for ends in (a_ends, b_ends))
    starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
    order = np.lexsort((ends, starts))
    highest = np.maximum.accumulate(ends[order])
    breaks = starts[order][np.concatenate([[True], starts[order][1:] >= highest[:-1]])]
    first, last = np.searchsorted(b_ends, a_starts, "right"), np.searchsorted(b_starts, a_ends, "left")
    times = last - first
    a = np.repeat(np.arange(len(a_ends)), times)
    b = np.arange(len(a)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
    return np.searchsorted(a_starts, breaks), np.searchsorted(b_starts, breaks), a, b


def _letter_bytes() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is
    printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in printable]
    return {**{chr(byte): byte for byte in printable}, **{chr(256 + i): byte for i, byte in enumerate(hidden)}}


class TokenAligner:
    """Aligns a byte-level vocabulary (A) with a sentence-piece one (B)."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        letters = _letter_bytes()
        special = {i: t.content for i, t in self.a.get_added_tokens_decoder().items()}
        self.a_bytes = {i: special[i].encode() if i in special else bytes(letters[c] for c in token) for token, i in self.a.get_vocab().items()}
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        # no piece may reach over the beginning of a word
        self.by_word = not any(re.search(rb"[^ ] ", piece) for piece in self.b_bytes)
        self.known: dict[str, tuple | None] = {}

    def _aligned(self, words: list[str]) -> Iterator[tuple[str, tuple | None]]:
        """Each word with its numbers of tokens, its groups as text, and its links, as
        A's id * 2**32 + B's id; None where the tokens don't spell the word."""
        a_ids = [found.ids for found in self.a.encode_batch_fast(words, add_special_tokens=False)]
        b_ids = self.b.encode([word[1:] for word in words], num_threads=1)  # B puts a space before each
        good = []
        for word, a, b in zip(words, a_ids, b_ids):
            text = word.encode()
            if b"".join(map(self.a_bytes.__getitem__, a)) == text == b"".join(map(self.b_bytes.__getitem__, b)):
                good.append((word, a, b))
            else:
                yield word, None
        if not good:
            return
        a_all, b_all = (np.array([i for each in good for i in each[side]], np.int64) for side in (1, 2))
        a_ends = np.cumsum([len(self.a_bytes[i]) for i in a_all.tolist()])
        b_ends = np.cumsum([len(self.b_bytes[i]) for i in b_all.tolist()])
        a_first, b_first, i, j = coalesced(a_ends, b_ends)
        links = (a_all[i] << 32) + b_all[j]
        a_text, b_text = list(map(str, a_all.tolist())), list(map(str, b_all.tolist()))
        a_edges, b_edges = [*a_first.tolist(), len(a_all)], [*b_first.tolist(), len(b_all)]
        # the tokens, groups and links before the end of each word
        a_at, b_at = np.cumsum([len(a) for _, a, _ in good]), np.cumsum([len(b) for _, _, b in good])
        groups, ends = np.searchsorted(a_first, a_at).tolist(), np.searchsorted(i, a_at).tolist()
        group, link = 0, 0
        for (word, a, b), next_group, next_link in zip(good, groups, ends):
            text = ";".join(",".join(a_text[a_edges[g]:a_edges[g + 1]]) + "|" + ",".join(b_text[b_edges[g]:b_edges[g + 1]]) for g in range(group, next_group))
            yield word, (len(a), len(b), next_group - group, text, links[link:next_link].tobytes())
            group, link = next_group, next_link

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """For each text, with a space before it, the numbers of A's and B's tokens and of
        groups, the groups' digest, and the links. A text that the tokens don't spell has none."""
        cut = [_WORD.findall(" " + text) if self.by_word else [" " + text] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        own = dict(self._aligned(list({word for words in cut for word in words}.difference(self.known))))
        self.known.update((word, found) for word, found in own.items() if len(word) <= LONGEST)
        for text, words in zip(texts, cut):
            found = [own[word] if word in own else self.known[word] for word in words] if text else [None]
            if None in found:
                yield 0, 0, 0, "", np.zeros(0, np.int64)
            else:
                a, b, groups, spelled, links = zip(*found)
                yield sum(a), sum(b), sum(groups), hashlib.sha256(";".join(spelled).encode()).hexdigest(), np.frombuffer(b"".join(links), np.int64)


_aligners: dict[str, TokenAligner] = {}


def _aligner(name: str, vocabularies) -> TokenAligner:
    """One aligner for each worker process and pair of vocabularies."""
    if name not in _aligners:
        _aligners[name] = TokenAligner(*vocabularies.value)
    return _aligners[name]


def _linked(docs: DataFrame, name: str, vocabularies, chunk_links: int) -> DataFrame:
    """The figures of each document, and its distinct links as places in the list of its
    chunk (``places``, ``times``). The first row of a chunk has this list, with how many of
    the chunk's documents hold each link (``pairs``)."""
    fields = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
              ("places", pa.binary()), ("times", pa.binary())]
    pair = pa.list_(pa.struct([("pair", pa.int64()), ("place", pa.int32()), ("docs", pa.int64())]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(name, vocabularies)
        task, chunk = TaskContext.get().partitionId(), 0
        ids, rows, links, size = [], [], [], 0

        def flush() -> pa.RecordBatch:
            distinct, place = np.unique(np.concatenate([own for own, _ in links]), return_inverse=True)
            place = place.astype(np.int32)
            ends = np.cumsum([len(own) for own, _ in links]).tolist()
            places = [place[start:end].tobytes() for start, end in zip([0, *ends], ends)]
            listed = [{"pair": p, "place": i, "docs": n} for i, (p, n) in enumerate(zip(distinct.tolist(), np.bincount(place).tolist()))]
            values = [*zip(*rows), places, [times.tobytes() for _, times in links]]
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids), pa.array([(task << 32) + chunk] * len(rows), pa.int64()),
                 *(pa.array(own, kind) for own, (_, kind) in zip(values, fields)), pa.array([listed] + [None] * (len(rows) - 1), pair)],
                ["doc_id", "chunk", *(field for field, _ in fields), "pairs"])

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids.append(part["doc_id"])
                for n_a, n_b, n_groups, digest, found in aligner.align(part["text"].to_pylist()):
                    rows.append((n_a, n_b, n_groups, len(found), digest))
                    own, times = np.unique(found, return_counts=True)
                    links.append((own, times.astype(np.int32)))
                    size += len(own)
                if size > chunk_links:
                    yield flush()
                    chunk += 1
                    ids, rows, links, size = [], [], [], 0
        if rows:
            yield flush()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(align, f"doc_id {kind}, chunk long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                  "places binary, times binary, pairs array<struct<pair:long,place:int,docs:long>>")


def align_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text",
                     chunk_links: int = CHUNK_LINKS) -> DataFrame:
    """How the tokens of two vocabularies lie on each text, and how usual their links are.

    A group is a smallest run of bytes that both vocabularies cut at both ends; a link is
    an occurrence of two overlapping tokens. The count of two ids is the number of
    documents that link them. ``n_best`` counts the links whose count is the highest of
    their A id, and ``count_sum`` adds up the counts of all links. A text that is NULL or
    empty, or that the tokens of either vocabulary don't spell, has no tokens. The files
    are read where the job is planned and sent to the executors.
    """
    ship_package(docs.sparkSession)
    with open(byte_level_path, encoding="utf-8") as file:
        byte_level = file.read()
    with open(pieces_path, "rb") as file:
        pieces = file.read()
    name = hashlib.sha256(byte_level.encode() + pieces).hexdigest()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    linked = stored(_linked(rows, name, docs.sparkSession.sparkContext.broadcast((byte_level, pieces)), chunk_links), "token-links")

    pairs = linked.where("pairs is not null").select(F.col("chunk").alias("within"), F.inline("pairs"))
    counts = stored(pairs.groupBy("pair").agg(F.sum("docs").alias("count")), "link-counts")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("highest"))
    counts = counts.join(highest, F.shiftright("pair", 32) == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    looked_up = pairs.join(counts, "pair").select("within", "place", "count", "best")

    def total(chunk: pa.Table, found: pa.Table) -> pa.Table:
        place = found["place"].to_numpy()
        count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        count[place], best[place] = found["count"].to_numpy(), found["best"].to_numpy()
        sums = []
        for places, times in zip(chunk["places"], chunk["times"]):
            at, n = np.frombuffer(places.as_buffer(), np.int32), np.frombuffer(times.as_buffer(), np.int32)
            sums.append((int(best[at] @ n), int(count[at] @ n)))
        n_best, count_sum = zip(*sums) if sums else ((), ())
        return chunk.drop_columns(["chunk", "places", "times"]).append_column("n_best", pa.array(n_best, pa.int64())).append_column(
            "count_sum", pa.array(count_sum, pa.int64()))

    kind = rows.schema["doc_id"].dataType.simpleString()
    out = linked.drop("pairs").groupBy("chunk").cogroup(looked_up.groupBy("within")).applyInArrow(
        total, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents under the byte-level and the sentence-piece vocabulary in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
