"""Token alignment against a plain version that encodes whole texts. All texts are made up."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from civicflow.llm import token_alignment

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, chunk string, pairs string, n_a string"
rng = np.random.default_rng(3)
PARTS = ["the", "The", " ", "  ", "\n", "\n\n ", "\t", "naïve", "Übergröße", "漢字", "🙂", " ", " ", "\u0085", "\x1c", "\x00", ",", "...", "'s", "don't",
         "12345", "<s>", "<|endoftext|>", "<0x41>", "unbelievable", "straße", "é", "x" * 70]
TEXTS = [None, "", " ", "  a", "a ", "a▁b", "the cat sat on the mat", "the cat sat on the mat", "漢字" * 500, "a" * 3000]
TEXTS += ["".join(rng.choice(PARTS, rng.integers(1, 60))) for _ in range(300)] + [" ".join(rng.choice(PARTS, 40)) for _ in range(60)]
ROWS = [(i, text, "a", "b", None) for i, text in enumerate(TEXTS)] + [(None, "the cat", None, None, None), (6, "the cat", None, None, None)]


def plain_links(text, a, b, spelled_a, spelled_b):
    """Groups and links of one text, from its tokens' byte ranges."""
    whole = (" " + (text or "")).encode()
    sides = []
    for ids, spelled in ((a.encode(" " + (text or ""), add_special_tokens=False).ids, spelled_a), (b.encode(text or ""), spelled_b)):
        if not text or b"".join(map(spelled, ids)) != whole:
            return [], [], [], []
        ends = np.cumsum([len(spelled(i)) for i in ids]).tolist()
        sides.append([(start, end, i) for start, end, i in zip([0, *ends], ends, ids)])
    cuts = sorted({end for _, end, _ in sides[0]} & {end for _, end, _ in sides[1]})
    groups = ["|".join(",".join(str(i) for start, end, i in side if low <= start < high) for side in sides) for low, high in zip([0, *cuts], cuts)]
    links = [(i, j) for start, end, i in sides[0] for start2, end2, j in sides[1] if start < end2 and start2 < end]
    return sides[0], sides[1], groups, links


def plain_alignment(rows):
    a, b = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    aligner = token_alignment.TokenAligner(open(BYTE_LEVEL, encoding="utf-8").read(), open(PIECES, "rb").read())
    found = [plain_links(text, a, b, aligner.a_bytes.__getitem__, aligner.b_bytes.__getitem__) for _, text, *_ in rows]
    count = Counter(pair for *_, links in found for pair in set(links))
    highest = Counter()
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    for (doc, *_), (own_a, own_b, groups, links) in zip(rows, found):
        yield (str(doc), len(own_a), len(own_b), len(groups), len(links), sum(count[p] == highest[p[0]] for p in links), sum(count[p] for p in links),
               hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("links", [2_000_000, 300])
def test_alignment_equals_that_of_whole_texts(spark, links):
    found = token_alignment.align_tokenizers(spark.createDataFrame(ROWS, SCHEMA).repartition(3), BYTE_LEVEL, PIECES, chunk_links=links)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted((str(row[0]), *row[1:]) for row in found.collect()) == sorted(plain_alignment(ROWS))


def test_empty_table(spark):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), BYTE_LEVEL, PIECES).count() == 0
