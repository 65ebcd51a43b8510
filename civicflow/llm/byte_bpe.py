"""Byte-level BPE in linear time: longest matches, with backtracking where two adjacent
tokens could not have come out of the merges."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.workers import ship_package
from civicflow.session import read_table

#: The split pattern of the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct word texts, and pairs of tokens, that a worker remembers; a memory is emptied when full.
REMEMBERED = 1_000_000
# A word with the white space before it; no match of the split pattern crosses its end.
_UNIT = re.compile(r"\s*\S+|\s+")
# White space to Python's \s, but not to the split pattern.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class BytePairEncoder:
    """Encodes and decodes with one rank table (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.tokens = ranks, {i: t for t, i in ranks.items()}
        # the Unicode property, as the vocabulary's own library reads \s
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self.matches = ahocorasick.Automaton()
        for token, i in ranks.items():
            self.matches.add_word(token.decode("latin-1"), (i, len(token)))
        self.matches.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int] = {}
        self.units: dict[str, bytes] = {}

    def merged(self, text: bytes) -> list[int]:
        """The ids of a short text by applying the merges one by one."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks) + 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank > len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def fit(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens side by side (left -1: none)."""
        known = self.fits.get((left, right))
        if known is None:
            pair = [right] if left < 0 else [left, right]
            known = self.fits[left, right] = self.merged(b"".join(self.tokens[i] for i in pair)) == pair
        return known

    def prefix(self, token: int) -> int:
        """The longest token that this one starts with, other than itself; -1: none."""
        known = self.shorter.get(token)
        if known is None:
            text = self.tokens[token]
            known = self.shorter[token] = next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), -1)
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern. Each end position is ruled out at
        most once, so the work grows with the length."""
        if piece in self.ranks and self.fit(-1, self.ranks[piece]):
            return [self.ranks[piece]]
        longest = [-1] * (len(piece) + 1)
        for end, (token, size) in self.matches.iter(piece.decode("latin-1")):
            longest[end + 1 - size] = token  # ends ascend, so the last is the longest
        out: list[int] = []
        dead, at, token = bytearray(len(piece) + 1), 0, longest[0]
        while at < len(piece):
            last = out[-1] if out else -1
            while token >= 0:
                end = at + len(self.tokens[token])
                if not dead[end] and self.fit(last, token):
                    out.append(token)
                    at, token = end, longest[end]
                    break
                token = self.prefix(token)
            else:
                if not out:
                    raise ValueError("a byte has no token in the rank table")
                dead[at] = 1
                token = out.pop()
                at -= len(self.tokens[token])
        return out

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without special tokens."""
        units, known = ([text] if _SEPARATORS.search(text) else _UNIT.findall(text)), self.units
        for memory in (known, self.fits):
            if len(memory) > REMEMBERED:
                memory.clear()
        out = []
        for unit in units:
            ids = known.get(unit)
            if ids is None:
                ids = np.array([i for piece in self.split(unit) for i in self.encode_piece(piece.encode())], np.uint32).tobytes()
                if len(unit) <= 64:
                    known[unit] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.uint32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_encoders: dict[str, BytePairEncoder] = {}


def _encoder(name: str, ranks) -> BytePairEncoder:
    """One encoder for each worker process and rank table."""
    if name not in _encoders:
        _encoders[name] = BytePairEncoder(ranks.value)
    return _encoders[name]


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = False) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them.

    The rank file is read where the job is planned and sent to the executors. A NULL or
    empty text has no tokens. ``with_ids`` adds the ids themselves.
    """
    ship_package(docs.sparkSession)
    ranks = read_ranks(ranks_path)
    name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(name, sent)
        decimal = {i: str(i) for i in encoder.tokens}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = encoder.encode(text).tolist()
                rows.append((len(ids), hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(encoder.decode(ids)).hexdigest(), *([ids] if with_ids else [])))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", *(["ids"] if with_ids else [])])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInPandas(digests, kind + (", ids array<int>" if with_ids else ""))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return encode_documents(read_table(spark, tables_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
