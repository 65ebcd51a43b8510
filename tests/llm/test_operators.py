"""The corpus operators on small made-up rows, against plain versions of the same rules.

ROWS holds odd ones: NULLs in every column, empty and blank texts, one very long text,
repeated rows and extra columns with clashing names.
"""

import hashlib
import os
import re
import time
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from civicflow.llm import (
    boosting, byte_bpe, fingerprints, near_duplicates, packing, pages, passages, personal_data, quality, sharding, site_lines)

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, part string, digest string, own string, "
          "value string, line string, `a.b` string")
rng = np.random.default_rng(5)
VOCABULARY = ["".join(rng.choice(list("abcdefghiklmnoprstuvw"), rng.integers(2, 9))) for _ in range(3000)]


def prose(words: int) -> str:
    return " ".join(rng.choice(VOCABULARY, words)).capitalize() + "."


LONG = "\n".join(prose(40) for _ in range(60))
TEXTS = [None, "", " \n\t", "one", "Ünïcode 漢字 🙂 text", "a" * 30_000, prose(60), prose(60), LONG, LONG, LONG.replace(LONG[400:420], "changed"), "x\n" * 50]
ROWS = [(i, t, "en", f"site{i % 3}", None, *"abcdef") for i, t in enumerate(TEXTS)]
ROWS += [ROWS[6], (None, prose(50), None, None, None, *[None] * 6), (None, None, None, None, None, *[None] * 6)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(rows=ROWS):
    return [r[1] or "" for r in rows]


def test_every_operator_takes_an_empty_table(none):
    for rows in (fingerprints.compare_with_edits(none), sharding.assign_shards(none, sharding.SIXTEEN_SHARDS), byte_bpe.encode_documents(none, RANKS),
                 packing.pack_documents(none, WORDS), site_lines.remove_boilerplate(none), passages.remove_repeats(none),
                 near_duplicates.near_duplicate_classes(none), near_duplicates.one_of_each(none), personal_data.find_personal_data(none),
                 personal_data.mask_personal_data(none), pages.extract_pages(none, "doc_id", "source", "text")):
        assert rows.count() == 0


def test_fingerprints_of_edited_texts(docs):
    got = fingerprints.compare_with_edits(docs).collect()
    order = sorted(ROWS, key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    want = []
    for row, after in zip(order, [*order[1:], order[0]]):
        text, half = row[1] or "", len(row[1] or "") // 2
        want.append((str(row[0]), len(text), hashlib.sha256((text[:len(text) - half] + (after[1] or "")[:half]).encode()).hexdigest()))
    assert sorted((str(r["doc_id"]), r["n_chars"], r["edited_sha256"]) for r in got) == sorted(want)
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[8]["fingerprint"] == by_id[9]["fingerprint"] and by_id[8]["near_next"] == 1 and by_id[9]["near_next"] > 0.9
    assert 0.2 < by_id[8]["near_edited"] <= 1 and by_id[6]["near_next"] in (0, 1)


def test_winnowing_takes_the_rightmost_least_hash(spark):
    text = " ".join(["a b c d e f g"] * 12)
    row = fingerprints.with_fingerprint(spark.createDataFrame([(text,)], "text string"), "text", "own").first()
    words = text.split()
    grams = [r[0] for r in spark.createDataFrame([tuple(words[i:i + 5]) for i in range(len(words) - 4)], "a string, b string, c string, d string, e string").select(F.xxhash64("*")).collect()]
    want = []
    for start in range(len(grams) - fingerprints.WINDOW + 1):
        at = min(range(start, start + fingerprints.WINDOW), key=lambda i: (grams[i] >> 28, -i))
        if at not in want:
            want.append(at)
    assert [g["at"] for g in row["own"]] == want and [g["hash"] for g in row["own"]] == [grams[i] for i in want]


def test_shards_have_gapless_slots_and_grow_by_moves_into_the_new_one(spark, docs):
    ids = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    grown = sharding.with_new_region(sharding.SIXTEEN_SHARDS)
    for rows in (ids, docs):
        got = sharding.assign_shards(rows, sharding.SIXTEEN_SHARDS, grown).toPandas()
        assert len(got) == rows.count() and all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
        assert (got.loc[got["shard"] != got["grown_shard"], "grown_shard"] == 16).all()
    assert sorted(got["text_crc32"]) == sorted(zlib.crc32(t.encode()) for t in texts())
    heavier = {**sharding.SIXTEEN_SHARDS, "region-1": {**sharding.SIXTEEN_SHARDS["region-1"], "rack-1-1": {12: 3.0, 13: 1.0, 14: 1.0, 15: 1.0}}}
    moved = ids.select(sharding.shard_of(F.col("doc_id"), sharding.SIXTEEN_SHARDS).alias("a"), sharding.shard_of(F.col("doc_id"), heavier).alias("b")).where("a <> b")
    assert moved.where("a < 8 and b < 8").count() == 0 and moved.where("b >= 8").count() == moved.count() > 0


def test_byte_bpe_equals_the_vocabulary_s_own_library(docs):
    ranks = byte_bpe.read_ranks(RANKS)
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.encode_documents(docs, RANKS, with_ids=True).collect()
    assert sorted(r["ids"] for r in got) == sorted(own.encode_ordinary(t) for t in texts())
    assert sorted(r["decoded_sha256"] for r in got) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in texts())
    one = byte_bpe.BytePairEncoder(ranks)
    for _ in range(500):
        text = "".join(rng.choice(list(" \n\t.,'stremvldabAB01é漢\x1c\x85 🙂-"), 40))
        assert one.encode(text).tolist() == own.encode_ordinary(text)


def test_quality_counts_and_constraints(docs):
    def repeated(words):
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        return len({j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)})

    for text in [*texts(), "a b c d e f g h " * 3 + "z", "p q\nr\n p q\np q\n\n#1|"]:
        if len(text) > 20_000:
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality.statistics(text)[0] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated(words)]
    x = rng.random((3000, 3))
    y = (x[:, 0] + 0.3 * rng.random(3000) < 0.6).astype(float)
    model = boosting.fit(x[:2000], y[:2000], [-1, 0, 0])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.85  # held out; the label's own noise allows about 0.9
    rising = np.column_stack([np.linspace(0, 1, 50), np.full(50, .5), np.full(50, .5)])
    assert (np.diff(model.score(rising)) <= 1e-12).all()
    got = quality.score_quality(docs, boosting.fit(rng.random((50, len(quality.FEATURES))), np.ones(50), list(quality.FEATURES.values())))
    assert got.count() == len(ROWS) and got.where("base_failed and kept").count() == 0


def test_packing_round_trip(docs):
    encoder = Tokenizer.from_file(WORDS)
    got = packing.pack_documents(docs, WORDS, capacity=256).toPandas()
    want = []
    for row in ROWS:
        ids = [*encoder.encode(row[1] or "", add_special_tokens=False).ids, 1]
        want += [(str(row[0]), at // 256, at, len(ids[at:at + 256]), zlib.crc32(np.array(ids[at:at + 256], "<u4").tobytes())) for at in range(0, len(ids), 256)]
    have = [(str(None if d != d else int(d)), *r) for d, *r in got[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False)]
    assert sorted(have) == sorted(want)
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 256
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 256) + 1


def test_a_long_document_fills_sequences_of_its_own(spark):
    rows = [(0, " ".join(["word"] * 100_000))] + [(i, prose(5)) for i in range(1, 50)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), WORDS).toPandas()
    sizes = packed.groupby("sequence_id")["length"].sum()
    assert (sizes[:-1].sort_values()[1:] == 4096).all() and len(sizes) == -(-packed["length"].sum() // 4096)
    assert (packed["sequence_id"] < 0).sum() == 100_001 // 4096


def test_words_encoded_together_keep_their_ids():
    encoder = Tokenizer.from_file(WORDS)
    encoder.encode_special_tokens = True
    ends, known = packing.word_ends(encoder), {}
    # the capital dotted I splits in two when lower-cased, so its whole group is encoded word by word
    for text in [LONG, "plain İstanbul words", *("".join(rng.choice(list(" \n\t.,'stremvldabAB01éİſ漢\x1c\x85 🙂-</w>|"), 40)) for _ in range(1000))]:
        want = np.array(encoder.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert packing.encode_words(text, encoder, ends, known) == want


def test_local_search_saves_a_bin():
    sizes = [4, 4, 3, 3, 3, 3]
    assert len(packing.best_fit(sizes, 10)) == 3 and len(packing.local_search(packing.best_fit(sizes, 10), sizes, 10)) == 2


def test_page_text(spark):
    body = "<div>Site news</div><p>Own &amp; only {n}</p><p>Read more</p>"
    html = {
        "http://a.org/x/1": "<nav>Menu</nav><article><h1>Head</h1><p><b>One\n two</b><br>three<p>Four &lt;5<script>var t='</p>'</script></p>"
                            "<div class='comments'>Nice!</div></article><div class=ad>Buy</div><footer>(c)</footer>",
        "http://b.org/x/1": body.format(n=1), "http://b.org/x/2?q": body.format(n=2), "http://c.org/": body.format(n=3), "http://d.org/": None, "http://e.org/": "",
    }
    rows = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(html.items())] + [(9, None, "<p>No URL", "x"), (None, None, None, None)],
                                 "page_id long, url string, html string, lines string")
    got = {(r["page_id"]): r["text"] for r in pages.extract_pages(rows).collect()}
    assert got == {0: "Head One two three Four <5", 1: "Own & only 1", 2: "Own & only 2", 3: "Site news Own & only 3 Read more", 4: "", 5: "", 9: "No URL", None: ""}


def test_articles_are_compared_with_the_next_page(spark):
    teaser, said = "<article><h2>Our shop</h2><p>Open daily</p></article>", "<p>As we said</p>"
    html = {
        "http://a.org/1": f"<main><p>Site news</p><article><h1>One</h1>{said}</article>{teaser}</main>",
        "http://a.org/2": f"<main><p>Site news</p><article><h1>Two</h1>{said}</article>{teaser}</main>",
        "http://b.org/1": f"<p>Site news</p>{teaser}", "http://b.org/2": f"<p>Site news</p>{teaser}",
        "http://c.org/1": f"<p>Site news</p>{teaser}<p>1</p>", "http://c.org/2": f"<p>Site news</p>{teaser}<p>2</p>",
        "http://d.org/1": f"<p>Site news</p><article>{said}</article>", "http://d.org/2": "<p>Site news</p><p>No article</p>",
        "http://e.org/1": f"<main><h1>Old</h1><article>{said}</article></main>", "http://e.org/2": f"<main><h1>New</h1><article>{said}</article></main>",
    }
    got = {r["url"]: r["text"] for r in pages.extract_pages(spark.createDataFrame(list(enumerate(html.items())), "page_id long, page struct<url: string, html: string>").select("page_id", "page.*")).collect()}
    assert got == {"http://a.org/1": "One As we said", "http://a.org/2": "Two As we said", **{f"http://{s}.org/{i}": "Our shop Open daily" for s in "bc" for i in (1, 2)},
                   "http://d.org/1": "As we said", "http://d.org/2": "No article", "http://e.org/1": "Old As we said", "http://e.org/2": "New As we said"}


@pytest.mark.parametrize("html, blocks", [
    ("<ul><li class='share'>Tweet<li>Keep me</ul><p>Two</p>", ["Keep me", "Two"]), ("<ul><li class=share>a<ul><li>b</ul><li>c</ul>d", ["c", "d"]),
    ("<table><tr><td class=ad>x<td>y<tr><td>z</table>q", ["y", "z", "q"]), ("<dl><dt class=ad>x<dd>y</dl>z", ["y", "z"]),
    ("<div><p class=ad>no<div>yes</div>", ["yes"]), ("<div class=ad><p>x</i></div>keep", ["keep"]), ("<div class=ad>x<br/></div><hr>keep<br>it", ["keep it"])])
def test_elements_without_an_end_tag(html, blocks):
    assert pages.text_blocks(html) == (False, blocks)


def test_pages_of_repeated_lines_are_compared_quickly():
    a, b = (rng.choice(["Share", "Read more"], 5000).tolist() for _ in range(2))
    start = time.perf_counter()
    assert len(pages.common_lines(a, b)) > 3500
    assert time.perf_counter() - start < 1


def test_common_lines_is_a_longest_common_subsequence():
    for _ in range(300):
        a, b = ([int(x) for x in rng.integers(0, 4, rng.integers(0, 9))] for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        found, rest = sorted(pages.common_lines(a, b)), iter(b)
        assert len(found) == best[-1, -1] and all(a[i] in rest for i in found)


def test_lines_on_many_sites_go_but_for_one(spark, docs):
    rows = [(i, f"{prose(8)}\n All rights reserved. \n{prose(8)}", f"site{i}") for i in range(12)] + [(20 + i, "Few sites.", f"site{i % 9}") for i in range(30)]
    got = {r["doc_id"]: r for r in site_lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    for i, text, _ in rows:
        gone = 1 if 0 < i < 12 else 0
        assert got[i]["removed_lines"] == gone and got[i]["text"] == ("\n".join(text.split("\n")[::2]) if gone else text)
    same = site_lines.remove_boilerplate(docs)
    assert same.columns == [*docs.columns, "removed_lines"] and sorted(str(r["text"]) for r in same.collect()) == sorted(str(r[1]) for r in ROWS)


def test_repeated_passages(spark, docs):
    shared = prose(80)
    rows = [(1, f"{prose(50)} {shared} {prose(50)}"), (2, f"{prose(90)} {shared} {prose(9)}"), (3, prose(200))]
    got = {r["doc_id"]: r for r in passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["text"] == rows[0][1] and got[3]["text"] == rows[2][1] and not got[1]["removed"]
    assert all(part in shared + " " or part in " " + shared + " " for part in got[2]["removed"]) and got[2]["removed_chars"] > len(shared) / 2
    assert passages.remove_repeats(docs).count() == len(ROWS)
    data = np.frombuffer(LONG.encode(), np.uint8)
    before, after = passages.chunks(LONG)[2], passages.chunks("inserted " + LONG)[2]
    assert len(np.setdiff1d(before, after)) < 5 and passages.cuts(data)[-1] == len(data)


def test_near_duplicate_classes_equal_brute_force(spark, docs):
    base, rows = [prose(150) for _ in range(6)], []
    for group, text in enumerate(base):
        for copy in range(12):
            words = text.split()
            for _ in range(copy // 3):
                words[rng.integers(len(words))] = "edit" + str(rng.integers(10**6))
            rows.append((100 * group + copy, " ".join(words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    weights = near_duplicates.shingle_weights(frame)
    each = {i: near_duplicates.weighted(t, weights) for i, t in rows}
    lowest = {i: i for i in each}
    for _ in range(12):  # spread the lowest id over all links
        for a in each:
            for b in each:
                if near_duplicates.similarity(each[a], each[b]) >= 0.8:
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(frame).collect()} == lowest
    kept = near_duplicates.one_of_each(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and sorted(i for i in ids if i is not None) == [0, 2, 3, 4, 5, 6, 7, 8, 11] and ids.count(None) == 2


def test_copies_of_copies_share_a_class(spark):
    draw, rows = np.random.default_rng(11), []
    for family in range(40):
        words = list(draw.choice(VOCABULARY, 150))
        for copy in range(8):
            rows.append((100 * family + copy, " ".join(words)))
            for at in draw.integers(20 * copy, 20 * copy + 10, 2):  # only neighbours in this chain are similar
                words[at] = "edit" + str(draw.integers(10**6))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    weights = near_duplicates.shingle_weights(frame)
    each = [near_duplicates.weighted(t, weights) for _, t in rows]
    assert all(near_duplicates.similarity(a, b) >= 0.8 for i, (a, b) in enumerate(zip(each, each[1:])) if i % 8 < 7)
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(frame).collect()} == {i: i - i % 100 for i, _ in rows}


def test_a_text_joins_a_class_by_any_of_its_members(spark):
    draw, rows = np.random.default_rng(13), [(10_000 + i, f"filler{i}") for i in range(1000)]
    for family in range(30):
        words, edits = list(draw.choice(VOCABULARY, 600)), draw.permutation(18) * 30 + 10
        # the first text, one that is just similar to the last, six that just aren't, the last
        for copy, own in enumerate([0, 5, 4, 4, 4, 4, 4, 4, 18]):
            sites = set(draw.permutation(edits)[:own])
            rows.append((100 * family + copy, " ".join(f"edit{family}at{i}" if i in sites else w for i, w in enumerate(words))))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    weights = near_duplicates.shingle_weights(frame)
    first, second, third, last = (near_duplicates.weighted(dict(rows)[i], weights) for i in (0, 1, 2, 8))
    assert near_duplicates.similarity(first, second) > near_duplicates.similarity(second, last) >= 0.8 > near_duplicates.similarity(third, last)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(frame).collect()}
    assert got == {i: i if i >= 10_000 else i - i % 100 for i, _ in rows}


def test_sketches_estimate_the_weighted_similarity():
    draw, off = np.random.default_rng(12), []
    for own, times in [(40, 1)] * 40 + [(100, 5)] * 40:  # 100 rare shingles in common, others frequent; or the common ones repeated
        found = np.unique(draw.integers(2**63, size=100 + 2 * own).astype(np.uint64) * np.uint64(2))
        part = draw.permutation(np.repeat([0, 1, 2], [100, own, own]))
        weight = np.where(part == 0, times * np.log(101), np.log(4) if times == 1 else np.log(101)).astype(np.float32)
        a, b = ((found[part != other], weight[part != other]) for other in (2, 1))
        like = near_duplicates.estimate(*(np.frombuffer(near_duplicates.sketch(*each), np.uint8) for each in (a, b)))
        off.append(like - near_duplicates.similarity(a, b))
    assert max(map(abs, off)) < near_duplicates.SLACK and abs(np.mean(off)) < 0.01


# Made-up identifiers; the card number is a well-known test number.
PRIVATE = ["Mail a.b@x-y.org, or c@d.e.f@g.h now", "From 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8", "Card 4111 1111-1111 1111. Not 4111 1111 1111 1112 or 12345678901234567890",
           "Call +1 (171) 555-2028 or +12 34, 🙂 +49-30-1234567-", "@ + . 1 -", "7" * 5000, "a" * 5000 + "@"]
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def fits(kind, found):
        digits = [int(c) for c in found if c.isdigit()][::-1]
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
        return kind == "email" or kind == "ip" and all(int(p) <= 255 for p in found.split(".")) or kind == "phone" and 9 <= len(digits) <= 15

    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in BASE.items() for m in re.finditer(p, text) if fits(k, m.group()))


def test_personal_data(spark, docs):
    frame = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(frame).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(PRIVATE)}
    clean = " ".join(r["text"] for r in personal_data.mask_personal_data(frame).collect())
    assert not any(hit in clean for hit in ("x-y.org", "0.255", "4111 1111-", "555-2028")) and "4111 1111 1111 1112" in clean
    same = personal_data.mask_personal_data(docs)
    assert same.columns == docs.columns and sorted(str(r["text"]) for r in same.collect()) == sorted(str(r[1]) for r in ROWS)


def test_terms_that_reveal_an_identifier(spark):
    rows = [(i, f"{prose(12)} Write to Zanzibar {prose(3)} z@mail.org {prose(12)}") for i in range(6)] + [(10 + i, prose(30)) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(frame).collect()}
    for i, text in rows:
        at = text.find("Zanzibar")
        assert (f"term:{at}:{at + 8}" in got[i]) == (i < 6) and (i < 6 or got[i] == "")


def test_a_name_far_from_an_identifier_reveals_it(spark):
    # made-up letters: the name at the head, the address in the signature
    rows = [(i, f"{prose(3)} Lee, {prose(80)} Email: lee@mail.org") for i in range(6)] + [(10 + i, prose(90)) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["spans"].split(",") for r in personal_data.find_personal_data(frame).collect()}
    clean = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(frame).collect()}
    for i, text in rows[:6]:
        at, end = text.find("Lee"), len(text)
        assert f"term:{at}:{at + 3}" in got[i] and f"term:{end - 12}:{end - 9}" not in got[i]
        assert "Lee" not in clean[i] and clean[i].endswith("[EMAIL]")
    assert all(clean[i] == text for i, text in rows[6:])


def test_pipeline_stages_keep_the_columns(spark, scratch):
    rows = [(i, prose(60) if i % 7 else "### " * 40, "en", f"site{i % 3}", 1) for i in range(120)]
    rows += [(200 + i, rows[1][1], "en", "site1", 1) for i in range(3)] + [(None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 7 > 0), 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).select("doc_id").collect()}
    assert packed == {i for i in range(120) if i % 7}
