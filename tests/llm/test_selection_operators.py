"""Url filters, vector codes and resampling against plain versions, on small rows with odd cases."""

import hashlib
import math
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from medtally.llm import licenses, resampling, sharding, url_filters, vector_codes

# Licences -------------------------------------------------------------


def test_notices_equal_a_comparison_of_all_blocks(spark):
    notices = [("a", "red green blue white"), ("b", "one two three four five six seven eight nine ten one"), ("a", "red stone"), ("c", "the end")]
    words = sorted({w for _, notice in notices for w in notice.split()}) + ["sand", "dust"]
    draw = random.Random(8)
    texts = [" ".join(draw.choices(words, k=draw.choice([0, 3, 12, 50, 200]))) for _ in range(120)]
    texts += ["sand " * draw.randrange(40) + notice.replace(" ", "\n", 3) + " dust" * 50 for _, notice in notices for _ in range(6)]
    expected = {}
    for i, text in enumerate(texts):
        found, best = set(), 0
        for label, notice in notices:
            wanted, stride = set(notice.split()), 32 if len(notice.split()) > 10 else 16
            parts = text.split()
            for start in range(0, len(parts), stride):
                share = len(wanted & set(parts[start : start + 2 * stride])) / len(wanted)
                if share >= 0.7:
                    found.add(label)
                    best = max(best, share)
        expected[i] = (",".join(sorted(found)), best)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = licenses.with_licenses(table, notices=notices, containment=0.7).collect()
    assert {r.doc_id: (r.labels, r.score) for r in rows} == expected


def test_a_long_text_takes_time_in_proportion(spark):
    seconds = []
    for n in (20_000, 20_000, 200_000):
        text = "stone license river " * n
        table = spark.createDataFrame([(1, text + licenses.NOTICES[5][1])], "doc_id long, text string")
        start = time.perf_counter()
        assert licenses.with_licenses(table).first().labels == "bsd"
        seconds.append(time.perf_counter() - start)
    assert seconds[2] < 10 * seconds[1] + 10


# Shards -------------------------------------------------------------


def test_frequent_texts_leave_equal_shards_to_the_others(spark):
    rows = [(i, "en", "web", "one text " * 20) for i in range(900)] + [(1000 + i, "en", None, f"text {i} " * 20) for i in range(2100)]
    docs = sharding.with_size(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string"))
    placed = sharding.with_shards(docs.drop("text"), 8).groupBy("shard").agg(F.sum("size").alias("size"), F.count_distinct("text_crc32").alias("texts")).collect()
    assert len(placed) == 8
    assert [r.shard for r in placed if r.texts == 1] == [7]
    others = [r["size"] for r in placed if r.texts > 1]
    assert max(others) < 1.15 * min(others)


# Resampling -------------------------------------------------------------

WORDS = ["Stone", "river", "ÉCOLE", "x", "日本", "a1", "night-time", "K\u212a", "long" * 40]


def features(text: str | None) -> tuple[list[str], list[str]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_equals_a_plain_version(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(WORDS, k=draw.choice([3, 19, 20, 21, 60]))) for _ in range(150)] + [None, "", " \n--", texts_with_copies := "same words " * 30, texts_with_copies]
    target = [" ".join(draw.choices(WORDS[:3], k=30)) for _ in range(5)] + [None]
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    corpus, wanted = (Counter(bucket(f) for text in side for f in features(text)[1]) for side in (texts, target))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
    expected, able = {}, []
    for i, text in enumerate(texts):
        words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(found), weight, score, None]
        able += [(-score, i)] if len(words) >= 20 else []
    for place, (_, i) in enumerate(sorted(able)[: 20 * len(able) // 100], 1):
        expected[i][3] = place
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double").repartition(3)
    scored = resampling.with_scores(docs, spark.createDataFrame([(t,) for t in target], "text string")).cache()
    found = resampling.with_ranks(scored, percent=20).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == expected


def test_equal_scores_are_drawn_by_id_and_odd_rows_never(spark):
    rows = [(i, 30, i // 40) for i in range(200)] + [(900, 19, 99), (None, 30, None)]
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, score long").repartition(5)
    drawn = {r.doc_id: r["rank"] for r in resampling.with_ranks(scored, percent=30).collect() if r["rank"]}
    assert drawn == {i: place for place, i in enumerate([*range(160, 200), *range(120, 140)][:60], 1)}
    assert resampling.with_ranks(scored.limit(0)).count() == 0
    assert resampling.with_ranks(scored, percent=0).where("rank is not null").count() == 0


def test_checksums_of_joined_texts():
    first, second = [b"", b"a", b"stone ", b"x" * 500], [b"river", b"", b"y" * 300, b"\xc3\xa9"]
    joined = resampling.append(
        np.array([zlib.crc32(x) for x in first], np.uint32), np.array([zlib.crc32(x) for x in second], np.uint32), np.array([len(x) for x in second])
    )
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(first, second, strict=True)]


# Vector codes -------------------------------------------------------------


def plain_codes(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int):
    ids = sorted(vectors)
    split = {i: np.array(vectors[i]).reshape(parts, -1) for i in ids}
    books = np.array([[split[i][p] for i in ids[:entries]] for p in range(parts)])
    for turn in range(rounds + 1):
        distance = {i: ((split[i][:, None] - books) ** 2).sum(axis=2) for i in ids}
        codes = {i: distance[i].argmin(axis=1) for i in ids}
        if turn < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    members = [split[i][p] for i in ids if codes[i][p] == e]
                    if members:
                        books[p, e] = np.sum(members, axis=0) // len(members)
    return {i: (bytes(codes[i].tolist()), int(distance[i].min(axis=1).sum())) for i in ids}, books


@pytest.mark.parametrize(("entries", "rounds"), [(8, 2), (12, 6), (1, 2), (250, 1)])
def test_vector_codes_equal_full_comparison(spark, entries, rounds):
    draw = np.random.default_rng(2)
    vectors = {i * 3: (draw.integers(-9, 9, 12) + 40 * (i % 5)).tolist() for i in range(200)}
    vectors |= {1000 + i: [7] * 12 for i in range(9)}
    odd = [(5000, None, "x"), (5001, [], "x"), (5002, [1, 2], "x")]
    rows = spark.createDataFrame([(i, v, None) for i, v in vectors.items()] + odd, "vec_id long, vector array<long>, codes string").repartition(4)
    found, books = vector_codes.compress(rows, parts=4, entries=entries, rounds=rounds)
    expected, expected_books = plain_codes(vectors, 4, entries, rounds)
    assert {r.vec_id: (bytes(r.codes), r.error) for r in found.collect()} == expected
    assert books.tolist() == expected_books.tolist()
    assert vector_codes.compress(rows.limit(0))[0].count() == 0


def test_most_parts_are_not_compared_again():
    draw = np.random.default_rng(4)
    centres = draw.integers(-5000, 5000, (30, 4, 3))
    vectors = centres[draw.integers(0, 30, 3000)] + draw.integers(-20, 20, (3000, 4, 3))
    history = [centres.transpose(1, 0, 2)]
    state = vector_codes.Codes(3000, 4)
    for _ in range(4):
        state.assign(vectors, history)
        history.append(history[-1] + draw.integers(-3, 3, history[-1].shape))
    assert state.compared < 1.1 * vectors.shape[0] * vectors.shape[1]


# Url filters -------------------------------------------------------------


def test_rules_fit_subdomains_and_paths(spark):
    urls = {
        "http://WWW.Example.NET/en/1?x#y": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.net/en/": ("a.net", "/en/", "net/", "block"),
        "https://a.net": ("a.net", "", None, "block"),  # half of what its host has is blocked by rule
        "x://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://example.com/de/?a=://b": ("example.com", "/de/", "example.com/de/", "block"),
        "http://b.org/fr": ("b.org", "/fr", None, "allow"),
        "http://b.org?q=/fr/": ("b.org", "", None, "allow"),
        "b.org/fr/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "http://c.ORG/FR/\u00c9": ("c.org", "/FR/\u00c9", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://" + "a." * 3000 + "org/fr/": ("a." * 3000 + "org", "/fr/", "org/fr/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, None, "kept") for i, u in enumerate(urls)], "page_id long, url string, html string, rule string")
    rules = spark.createDataFrame(url_filters.RULES, "verdict string, host string, path string")
    found = {r.url: (r.host, r.path, r["rule"], r.verdict) for r in url_filters.with_verdicts(pages, rules).collect()}
    assert found == urls
    assert url_filters.with_verdicts(pages.limit(0), rules).count() == 0


def test_trust_and_distrust_equal_power_iteration(spark):
    draw = random.Random(1)
    hosts = [f"h{i}" for i in range(30)]
    links = {(draw.choice(hosts), draw.choice(hosts)): draw.randint(1, 5) for _ in range(90)}
    seeds = {("trust", "h1"): 1.0, ("trust", "h2"): 0.5, ("distrust", "h3"): 1.0}
    exact = {}
    for kind in ("trust", "distrust"):
        edges = defaultdict(dict)
        for (a, b), n in links.items():
            edges[a if kind == "trust" else b][b if kind == "trust" else a] = n
        start = {h: 0.15 * seeds.get((kind, h), 0) for h in hosts}
        rank = dict(start)
        for _ in range(200):
            after = dict(start)
            for a, out in edges.items():
                for b, n in out.items():
                    after[b] += 0.85 * rank[a] * n / sum(out.values())
            rank = after
        exact[kind] = rank
    table = spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "source string, target string, pages long")
    start = spark.createDataFrame([(k, h, x) for (k, h), x in seeds.items()], "kind string, host string, amount double")
    found = {r.host: (r.trust, r.distrust) for r in url_filters.spread(table, start, tolerance=1e-6).collect()}
    for host in hosts:
        assert found.get(host, (0, 0)) == pytest.approx((exact["trust"][host], exact["distrust"][host]), abs=1e-4)


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    to = lambda *hosts: " ".join(f'<a class=x HREF="https://{h}/p">y</a>' for h in hosts) + '<a href="/local">z</a>'
    rows = [
        (1, "http://farm.test/1", to("bad.test")), (2, "http://farm.test/2", to("bad.test", "good.test")),
        (3, "http://fan.test/", to("good.test")), (4, "http://good.test/", to("friend.test")), (5, "http://friend.test/", "no links"), (6, "http://alone.test/", None),
    ]
    rules = spark.createDataFrame([("block", "bad.test", "/"), ("allow", "good.test", "/")], "verdict string, host string, path string")
    found = {r.host: r for r in url_filters.with_verdicts(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert {h: r.verdict for h, r in found.items()} == {
        "farm.test": "block", "fan.test": "allow", "good.test": "allow", "friend.test": "allow", "alone.test": "allow"
    }
    assert found["friend.test"].trust > 0 == found["alone.test"].trust
