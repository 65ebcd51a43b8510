"""Packing tokenised documents into training sequences: best fit, then local search."""

from __future__ import annotations

import hashlib
import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.tables import stored
from civicflow.llm.workers import ship_package
from civicflow.session import read_table

SEQUENCE_TOKENS = 4096
#: Documents that are packed together. Each group wastes less than one sequence.
GROUP_DOCUMENTS = 20_000
#: Passes of the local search, and fuller bins that each bin is tried with in a pass.
PASSES, PARTNERS = 6, 40
#: Distinct words that a worker remembers; the memory is emptied when full.
REMEMBERED = 1_000_000
#: Words that are encoded in one call.
AT_ONCE = 200


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items by descending length, each into the fullest bin that still takes it.
    Returns the item numbers of each bin."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r: some bin has room r
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fitting = rooms >> lengths[item]
        if fitting:
            room = lengths[item] + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        room -= lengths[item]
        if room:
            by_room.setdefault(room, []).append(at)
            rooms |= 1 << room
    return bins


def _exchange(full: list[int], low: list[int], lengths: list[int], room: int) -> tuple[list[int], int | None] | None:
    """The best way to make ``full`` fuller from ``low``: a move, a one-for-one or a
    two-for-one exchange. Returns what ``full`` takes and what it gives, or None if
    nothing fits in ``room``."""
    best, gain = None, 0
    low = sorted(low, key=lengths.__getitem__)
    sizes = np.array([lengths[i] for i in low])
    for out in [None, *{lengths[i]: i for i in full}.values()]:
        free = room + (lengths[out] if out is not None else 0)
        given = free - room
        one = int(np.searchsorted(sizes, free, "right")) - 1
        if one >= 0 and sizes[one] - given > gain:
            best, gain = ([low[one]], out), int(sizes[one]) - given
        if out is not None and len(low) > 1:
            other = np.minimum(np.searchsorted(sizes, free - sizes, "right") - 1, np.arange(len(low)) - 1)
            pair = np.where(other >= 0, sizes + sizes[other], 0)
            first = int(pair.argmax())
            if pair[first] - given > gain:
                best, gain = ([low[first], low[other[first]]], out), int(pair[first]) - given
    return best


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Shift documents from emptier into fuller bins, in passes over the bins that have
    room, until no more bins can be saved, a pass changes nothing or ``PASSES`` are done.
    Each step raises the sum of squared fills; a bin that runs empty is saved."""
    fill = [sum(lengths[i] for i in b) for b in bins]
    fewest, used = -(-sum(fill) // capacity), len(bins)
    for _ in range(PASSES):
        under = sorted((k for k in range(len(bins)) if 0 < fill[k] < capacity), key=lambda k: fill[k])
        shifted = False
        for place, low in enumerate(under):
            for full in under[:place:-1][:PARTNERS]:
                while used > fewest and fill[low] and fill[low] <= fill[full] < capacity:
                    step = _exchange(bins[full], bins[low], lengths, capacity - fill[full])
                    if not step:
                        break
                    taken, out = step
                    moved = sum(lengths[i] for i in taken) - (lengths[out] if out is not None else 0)
                    bins[low] = [i for i in bins[low] if i not in taken] + ([out] if out is not None else [])
                    bins[full] = [i for i in bins[full] if i != out] + taken
                    fill[low], fill[full] = fill[low] - moved, fill[full] + moved
                    shifted, used = True, used - (not bins[low])
        if not shifted:
            break
    return [b for b in bins if b]


_PUNCTUATION = string.punctuation.encode()
_words: dict[str, tuple] = {}


def _tokenizer(name: str, vocabulary):
    """One tokenizer and word memory for each worker process and vocabulary."""
    if name not in _words:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(vocabulary.value)
        encoder.encode_special_tokens = True  # their strings in a text are ordinary text
        _words[name] = encoder, word_ends(encoder), {}
    return _words[name]


def word_ends(encoder) -> np.ndarray:
    """Which ids end a word."""
    out = np.zeros(encoder.get_vocab_size(), bool)
    out[[at for token, at in encoder.get_vocab().items() if token.endswith(encoder.model.end_of_word_suffix)]] = True
    return out


def _stem(word: bytes) -> bytes:
    """``word`` without the punctuation after its last letter or digit, which the split
    pattern takes as a word of its own."""
    stem = word.rstrip(_PUNCTUATION)
    return stem if stem and stem.decode()[-1].lower()[-1].isalnum() else word


def _encode_new(words: list[bytes], encoder, ends: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """Each word with its ids.

    A word of letters has one id that ends a word, its last. So many are encoded as one
    text and told apart by these ids; if their number isn't that of the words, each is
    encoded on its own, as are words with other characters."""
    texts = [word.decode() for word in words]
    letters = [(word, text) for word, text in zip(words, texts) if text.isalpha()]
    alone = [(word, text) for word, text in zip(words, texts) if not text.isalpha()]
    runs = [letters[at:at + AT_ONCE] for at in range(0, len(letters), AT_ONCE)]
    for run, found in zip(runs, encoder.encode_batch_fast([" ".join(text for _, text in run) for run in runs], add_special_tokens=False)):
        ids = np.array(found.ids, "<u4")
        data, at = ids.tobytes(), (4 * np.flatnonzero(ends[ids]) + 4).tolist()
        if len(at) == len(run):
            yield from ((word, data[start:end]) for (word, _), start, end in zip(run, [0, *at], at))
        else:
            alone += run
    for (word, _), found in zip(alone, encoder.encode_batch_fast([text for _, text in alone], add_special_tokens=False)):
        yield word, np.array(found.ids, "<u4").tobytes()


def encode_words(text: str, encoder, ends: np.ndarray, known: dict[bytes, bytes]) -> bytes:
    """The ids of a text as little-endian 32-bit integers. The vocabulary drops white
    space and lower-cases, so words are encoded apart from their text and remembered."""
    words = text.encode().lower().split()
    missing = set(words).difference(known)
    if len(known) + len(missing) > REMEMBERED:
        known.clear()
        missing = set(words)
    if missing:
        stems = {word: _stem(word) for word in missing}
        new = list({*stems.values(), *(word[len(stem):] for word, stem in stems.items() if stem != word)}.difference(known))
        known.update(_encode_new(new, encoder, ends))
        for word, stem in stems.items():
            if stem != word:
                known[word] = known[stem] + known[word[len(stem):]]
    return b"".join(map(known.__getitem__, words))


def token_pieces(docs: DataFrame, vocabulary_path: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity`` tokens."""
    ship_package(docs.sparkSession)
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    name = hashlib.sha256(vocabulary.encode()).hexdigest()
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, ends, known = _tokenizer(name, sent)
        for batch in batches:
            rows = []
            for at, text in enumerate(batch["text"]):
                ids = encode_words(text, encoder, ends, known) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((at, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = batch["doc_id"].take(out["doc_id"]).to_numpy()
            yield out

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int = 1, capacity: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut. A piece that fills a sequence is one by
    itself. The others, at most one a document, are dealt at random into groups of bounded
    size, and each group is packed on its own; only lengths and ids are shuffled. A NULL or empty text is ``end_id`` alone; repeated rows are packed as
    often as they occur.
    """
    groups = max(1, round(docs.count() / GROUP_DOCUMENTS))
    pieces = stored(token_pieces(docs, vocabulary_path, end_id, capacity, id_col, text_col), "token-pieces")

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        lengths = group["length"].tolist()
        bins = local_search(best_fit(lengths, capacity), lengths, capacity)
        order = np.array([i for b in bins for i in b])
        out = group.drop(columns="part").iloc[order]
        out["sequence_id"] = np.repeat(np.arange(len(bins)), [len(b) for b in bins]) + (int(key[0]) << 32)
        out["offset"] = out.groupby("sequence_id")["length"].cumsum() - out["length"]
        return out

    # the checksum spreads pieces whose ids are NULL or repeated
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("part")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    packed = pieces.where(F.col("length") < capacity).select("*", part).groupBy("part").applyInPandas(pack, f"{kinds}, sequence_id long, offset long")
    full = pieces.where(F.col("length") == capacity).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.union(full)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into 4096-token sequences with the vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, tables_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
