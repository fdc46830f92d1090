"""Corpus operators against brute-force versions, on small rows with odd cases."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from medtally.llm import (
    byte_bpe,
    language,
    licenses,
    mixing,
    near_duplicates,
    piece_counts,
    quality,
    repeated_passages,
    sharding,
    vector_search,
)
from medtally.llm.words import WordHashes, word_begins

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, root string"
WORDS = ["alpha", "beta", "gamma", "delta", "omega", "über", "naïve", "日本", "x", "stone", "river", "cloud"]


def passage(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


def texts() -> list[str | None]:
    """Copies, near copies, shared passages, white space of all kinds, nulls and a very long text."""
    base = passage(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    shared = passage(2, 30)
    return [
        base, base, near, None, "", " \n\t ", "a b", "a b", shared + " " + passage(3, 40), passage(4, 25) + "\n" + shared,
        "same " * 70, passage(5, 3000), base.replace(" ", "\n", 5), passage(6, 19), "1234 !!", shared,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, ["en", None, "de"][i % 3], ["web", None][i % 2], None, 0.5, "r") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_byte_bpe_equals_tiktoken_and_decodes_exactly(spark, docs, empty):
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    ranks = {token: i for i, token in enumerate(tokens)}
    expected = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    together = byte_bpe.with_token_ids(docs, tokens, decoded="decoded")
    apart = byte_bpe.with_decoded_text(byte_bpe.with_token_ids(docs, tokens), tokens)
    for row in together.collect() + apart.collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    assert byte_bpe.with_token_ids(empty, tokens).count() == 0


def test_piece_counts_equal_greedy_longest_match(docs, empty, spark):
    pieces = ["▁a", "▁al", "alp", "pha", "▁", "ph", "h", "a", "l", "p", "lp", "▁be", "ta1", "t", "b", "e"]
    known = set(pieces)

    def greedy(word: str) -> int:
        i = count = 0
        while i < len(word):
            size = next((n for n in range(len(word) - i, 0, -1) if word[i : i + n] in known), 0)
            count += 1 if size else len(word[i].encode())
            i += size or 1
        return count

    counted = docs.select("text", piece_counts.piece_counts(pieces, docs.text).alias("n"))
    for row in counted.collect():
        parts = (row.text or "").split()
        assert (row.n.n_words, row.n.n_tokens) == (len(parts), sum(greedy("▁" + w) for w in parts))
    assert empty.select(piece_counts.piece_counts(pieces, empty.text)).count() == 0


def test_languages_are_told_apart_on_unseen_texts(spark, empty):
    vocabulary = {"en": "the of and with this that from there which", "de": "der die und nicht ein ist auf sich dem", "fr": "le la les des une dans pour que est"}
    rows = []
    for i in range(240):
        lang = ["en", "de", "fr"][i % 3]
        draw = random.Random(i)
        rows.append((i, " ".join(draw.choices(vocabulary[lang].split(), k=12)), lang, None, None, 0.1, "r"))
    rows += [(900, None, "en", None, None, None, None), (901, "12 !?", "de", None, None, None, None), (902, "der", None, None, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    model = language.learn_from_documents(table)
    found = {r.doc_id: r for r in language.with_language(table, model).collect()}
    assert len(found) == len(rows)
    assert np.mean([found[i].lang_pred == rows[i][2] for i in range(240)]) > 0.98
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert found[900].ambiguous and found[900].score == 0
    nothing = language.learn_from_documents(empty)
    assert {r.lang_pred for r in language.with_language(table, nothing).collect()} == {"und"}


def test_quality_measures_equal_plain_counting(docs):
    for row in docs.select("text", quality.text_measures(docs.text).alias("m")).collect():
        text, found = row.text or "", words(row.text)
        windows = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        covered = {j for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if words(line)]
        assert tuple(row.m) == (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_cutoffs_are_chosen_only_with_enough_evidence():
    assert quality.binomial_tail(3, 10, 0.3) == pytest.approx(0.6496107184)
    assert quality.binomial_tail(0, 500, 0.01) == pytest.approx(0.99**500)
    assert quality.binomial_tail(10, 10, 0.5) == 1


def test_small_strata_get_cutoffs_and_the_joint_loss_stays_limited(spark):
    clean = (100, 500, 0, 0, 0)
    rows = [(lang, *clean) for lang in ("de", "en", "fr") for _ in range(230)]
    # Each kind of flaw alone is rare enough among the good texts of "es", but not both together.
    rows += [("es", 100, 500, 200 * (i < 9), 0, 28 * (9 <= i < 18)) for i in range(1000)]
    rows += [("it", *clean)] * 50
    measured = spark.createDataFrame(rows, "lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    cutoffs = quality.select_cutoffs(measured, F.lit(True), measured.lang, quality.RiskLimit())
    strictest = {name: tried[-1] for name, tried in quality.SIGNALS.items()}
    assert cutoffs.pop("es") == {name: cutoff for name, cutoff in strictest.items() if name != "repeated_words_share"}
    assert cutoffs == dict.fromkeys(("de", "en", "fr"), strictest)


@pytest.mark.parametrize("crowd", [2, 4096])
def test_near_duplicates_equal_all_pairs(docs, empty, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD_TEXTS", crowd)
    sets = {}
    for i, text in enumerate(texts()):
        found = words(text)
        sets[i * 3] = {tuple(found[j : j + 5]) for j in range(max(1, len(found) - 4))} if found else set()
    links, root = Counter(), {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links.update((a, b))
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.similar_documents(docs).collect()}
    assert found == {i: (root[i], links[i]) for i in sets}
    assert near_duplicates.similar_documents(empty).count() == 0


def test_near_duplicates_are_counted_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 3)
    base = passage(9, 300).split()
    rows = [(i, " ".join([*base[:i], "other", *base[i + 1 :]])) for i in range(10)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates.similar_documents(table).collect()} == {(i, 0, 9) for i in range(10)}


def test_texts_chained_by_chance_are_not_compared_as_one_group(spark, monkeypatch):
    long = passage(12, 6000).split()  # each text shares much with the next, but only one pair is similar
    rows = [(i, " ".join(long[i * 40 : i * 40 + 150])) for i in range(90)]
    rows.append((90, rows[40][1] + " one more"))
    table = spark.createDataFrame(rows, "id long, text string")
    similarity = near_duplicates.Similarity()
    signed = near_duplicates._signatures(table, similarity.words, *similarity.bands()).select("id", "bands")
    largest = {}
    for crowd in (3, 4096):
        monkeypatch.setattr(near_duplicates, "CROWD_TEXTS", crowd)
        found = {r.id: r.root for r in near_duplicates.candidate_groups(table, signed, similarity).collect()}
        largest[crowd] = max(Counter(found.values()).values())
        assert found[40] == found[90]
    assert 2 * largest[3] < largest[4096]
    monkeypatch.setattr(near_duplicates, "CROWD_TEXTS", 3)
    classes = near_duplicates.similar_documents(table.withColumnRenamed("id", "doc_id")).where("n_links > 0").collect()
    assert {tuple(r) for r in classes} == {(40, 40, 1), (90, 40, 1)}


@pytest.mark.parametrize("bucket", [200, 8_000_000])
def test_repeated_passages_equal_a_scan_in_order(docs, empty, monkeypatch, bucket):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket)
    seen, expected = set(), {}
    for i, text in enumerate(texts()):
        found, gone = words(text), set()
        for j in range(len(found) - 19):
            window = tuple(found[j : j + 20])
            gone |= set(range(j, j + 20)) if window in seen else set()
            seen.add(window)
        expected[i * 3] = (len(found), len(gone), " ".join(w for j, w in enumerate(found) if j not in gone))
    kept = repeated_passages.without_repeated_passages(docs.union(docs.where("doc_id = 0")))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_words) for r in kept.collect()} == expected
    assert repeated_passages.without_repeated_passages(empty).count() == 0


def test_packed_stretches_leave_a_task_in_small_pieces(monkeypatch):
    draw = random.Random(5)
    texts = [(i, 0, " ".join(draw.choices("abcdefghijklmnop", k=400)).encode()) for i in range(50)]
    pack = lambda: repeated_passages._pack(list(texts), WordHashes(), np.zeros(1 << 16, bool), 20, 16)
    whole = [row for batch in pack() for row in batch.to_pylist()]
    monkeypatch.setattr(repeated_passages, "_SENT_BYTES", 1)
    pieces = list(pack())
    assert [row for piece in pieces for row in piece.to_pylist()] == whole and len(whole) == 16
    assert max(piece.num_rows for piece in pieces) == 1


def test_words_of_many_texts_are_hashed_at_once():
    draw = random.Random(6)  # the words are made up for the test, as is the NUL character in one
    texts = [(i, 0, " ".join(draw.choices(["a", "b\0", "b", "c" * 8, "c" * 9, "ü" * 32], k=30)).encode()) for i in range(50)]
    known = WordHashes()
    assert sum(batch.num_rows for batch in repeated_passages._pack(texts, known, np.zeros(1 << 16, bool), 20, 4)) == 4
    assert not known  # no word was looked up by itself


def test_hash_of_a_word_in_a_line_depends_on_that_word_alone():
    # made up for the test: words of all lengths, and some with NUL characters
    listed = [(letter * n).encode() for letter in "xyü" for n in range(1, 150)] + [b"x\0", b"\0", b"\0\0"]
    hashes = {}
    for order in (listed, listed[::-1], listed[1::2] + listed[::2]):
        line = b" ".join(order)
        for word, value in zip(order, WordHashes().of_line(line, word_begins(line)).tolist(), strict=True):
            assert hashes.setdefault(word, value) == value
    assert len(set(hashes.values())) == len(listed)


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [draw.integers(-300, 300, 6).tolist() for _ in range(80)] + [[5] * 6] * 8
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = vector_search.top_k(rows.where("vec_id % 10 = 0"), rows, 5).collect()
    for q in range(0, 88, 10):
        best = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best
    usable, vector = vector_search.quantised("e")
    odd = spark.createDataFrame([(None,), ([1.0, None],), ([float("nan")],), ([float("inf")],), ([-0.001, 0.5],)], "e array<float>")
    assert [r[0] for r in odd.where(usable).select(vector).collect()] == [[-1, 128]]


def test_license_phrases_and_notices(spark, empty):
    rows = [
        (1, "Under the MIT-License!\nApache License, GNU general public license"), (2, "Permit licenses"), (3, None), (4, ""),
        (5, "text\nThis work is licensed under GNU, the General Public License, version 3.\nmore"), (6, "Licensed under CC BY-NC 4.0."),
    ]
    found = {r.doc_id: r for r in licenses.with_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (10, 3, 2, 7, "apache,gpl,mit")
    assert (found[2].n_words, found[2].n_base, found[2].first_word, found[2].labels) == (2, 0, None, "")
    assert found[3].n_words == found[4].n_words == 0
    assert found[5].labels == "gpl" and found[5].score == 1
    assert (found[6].base_labels, found[6].labels) == ("", "cc-by-nc")
    assert licenses.with_licenses(empty).count() == 0


def test_wrapped_notices_are_found_wherever_they_start(spark):
    rows, expected = [], {}
    for label, notice in licenses.NOTICES:
        parts = notice.split()
        for before in range(0, 60, 7):
            wrapped = " ".join(parts[: len(parts) // 2]) + "\n# " + " ".join(parts[len(parts) // 2 :])
            expected[len(rows)] = label
            rows.append((len(rows), "stone " * before + wrapped + "\nriver" * 30))
    spread = " ".join(word + " stone" * 20 for word in licenses.NOTICES[5][1].split())
    expected[len(rows)] = ""
    rows.append((len(rows), spread))
    found = licenses.with_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == expected
    assert all(r.score == 1 for r in found if r.labels)


def test_license_phrases_equal_a_scan_by_word(spark):
    parts = ["MIT", "License", "apache", "LICENSE", "general", "Public", "license,", "\n", "-", "É", "\u212a", "\u0130", "mit license"]
    draw = random.Random(4)
    rows = [(0, "MIT License"), (1, "...Apache license"), *((i, " ".join(draw.choices(parts, k=draw.randrange(12)))) for i in range(2, 300))]
    found = {r.doc_id: r for r in licenses.with_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text)
        every = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        at = {j: label for phrase, label in licenses.PHRASES.items() for j in range(len(every)) if every[j : j + phrase.count(" ") + 1] == phrase.split()}
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(every), len(at), min(at, default=None), max(at, default=None)), text
        assert r.base_labels == ",".join(sorted(set(at.values())))


def test_shards_are_even_and_keep_copies_together(spark, empty):
    rows = [(i, passage(i % 500, 5 + i % 60), ["en", "de", None][i % 3], f"s{i % 7}", None, None, None) for i in range(600)]
    sized = sharding.with_size(spark.createDataFrame(rows, SCHEMA))
    placed = sharding.with_shards(sized, 6).collect()
    size, slots, home = Counter(), {}, {}
    for row in placed:
        size[row.shard] += row.size
        slots.setdefault(row.shard, []).append(row.slot)
        assert home.setdefault(row.text, row.shard) == row.shard
    assert len(placed) == 600 and sorted(size) == list(range(6))
    assert max(size.values()) < 1.15 * min(size.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sharding.with_shards(sharding.with_size(empty), 6).count() == 0


def test_raking_reaches_all_target_shares(spark, empty):
    cells = [(s, lang, t, 50 + 37 * i % 400) for i, (s, lang, t) in enumerate((s, x, t) for s in ("a", "b", None) for x in ("en", "de") for t in ("u", "v"))]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    shares = {"source": {"a": 0.5, "b": 0.3, None: 0.2}, "lang": {"en": 0.6, "de": 0.4}, "topic": {"u": 0.7, "v": 0.3}}
    targets = {m: spark.createDataFrame(list(s.items()), f"{m} string, share double") for m, s in shares.items()}
    total = sum(c[3] for c in cells)
    raked = mixing.rake(table, targets).collect()
    for margin, wanted in shares.items():
        for value, share in wanted.items():
            assert sum(r.tokens * r.weight for r in raked if r[margin] == value) / total == pytest.approx(share, abs=1e-3)
    assert mixing.with_draw(mixing.with_margins(empty)).count() == 0


def test_drawn_sample_reaches_its_target_shares(spark):
    rows = [(i, "rare" if i % 50 == 0 else "hot", "en", "u" if i % 7 else "v", 100) for i in range(20_000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, tokens long")
    shares = {"source": {"rare": 0.07, "hot": 0.93}, "lang": {"en": 1.0}, "topic": {"u": 0.7, "v": 0.3}}
    targets = {m: spark.createDataFrame(list(s.items()), f"{m} string, share double") for m, s in shares.items()}
    drawn = mixing.with_draw(table, targets).collect()
    total = sum(r.tokens * r.copies for r in drawn)
    assert total == pytest.approx(0.9 * 100 * len(rows), rel=0.02)
    for margin, wanted in shares.items():
        for value, share in wanted.items():
            assert sum(r.tokens * r.copies for r in drawn if r[margin] == value) / total == pytest.approx(share, rel=0.04)


def test_layout_around_a_cut_passage_stays(spark):
    shared = passage(2, 30)
    rows = [(1, shared), (2, f"Title\n\n  * über\tone\n{shared}\n  * two \n"), (3, "a  b\n"), (4, None)]
    table = spark.createDataFrame([(i, text, None, None, len(text or ""), None, None) for i, text in rows], SCHEMA)
    kept = {r.doc_id: r for r in corpus_pipeline.remove_repeated_passages(spark, table, "").collect()}
    assert {i: r.text for i, r in kept.items()} == {1: shared, 2: "Title\n\n  * über\tone\n\n  * two \n", 3: "a  b\n", 4: None}
    assert kept[2].n_chars == len(kept[2].text)


def test_kept_words_digest(spark):
    table = spark.createDataFrame([(1, "a b  c")], "doc_id long, text string")
    kept = repeated_passages.without_repeated_passages(table).first().kept_words
    assert hashlib.sha256(kept.encode()).hexdigest() == hashlib.sha256("a b c".encode()).hexdigest()
