"""Each operator against a plain Python version, on small rows with odd cases among them."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import Row
from pyspark.sql import functions as F

from ratingkit.llm import (
    components, decontamination, mixing, near_duplicates, personal_data, secret_scan, sharding, token_counts,
    topk_search, toxicity, url_filter,
)
from ratingkit.llm.spans import listed

ODD = [None, "", " \t\n", "one", "Ünïcode wörds 漢字", "same text here", "same text here", "long " * 30_000]


def test_top_matches_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randint(-3, 3) for _ in range(6)]) for i in range(300)] + [(None, [1] * 6), (300, None), (301, [9])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in topk_search.top_matches(df.where("vec_id % 20 = 0"), df, 5, shard_rows=70, block_rows=6).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    known = {i: v for i, v in rows if i is not None and v is not None}
    for q in [i for i in known if i % 20 == 0]:
        scores = [(-sum(a * b for a, b in zip(known[q], v)), i) for i, v in known.items() if i != q]
        assert got.pop(q) == {n + 1: (i, -s) for n, (s, i) in enumerate(sorted(scores)[:5])}
    assert not got


def test_vectors_with_unusable_components_are_null(spark):
    df = spark.createDataFrame([([0.5, -0.01],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)], "v array<float>")
    assert [r[0] for r in df.select(topk_search.scaled_vector(F.col("v"))).collect()] == [[32, -1], None, None, None, None, []]


def test_search_in_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert topk_search.top_matches(empty, empty).count() == 0


def _copied(text, items, window=13):
    """Hit words and items of a text, by comparing every window with every place."""
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    words, hit, found = split(text), set(), set()
    for item, other in items:
        other = split(other)
        size = min(window, len(other))
        for i in range(len(other) - size + 1) if other else ():
            for j in range(len(words) - size + 1):
                if words[j : j + size] == other[i : i + size]:
                    hit |= set(range(j, j + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("pass_bytes", [10**9, 300])
def test_benchmark_matches_equal_brute_force(spark, documents, pass_bytes):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(12)] + ["É"]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([40, 30, 14, 13, 12, 3])] + [(6, None), (7, ""), (1, "w1 W2, w3 w4")]
    texts = ODD[:7] + [" ".join(rng.choices(words, k=30) + items[i % 6][1].split()[i % 5 :] + rng.choices(words, k=i)) for i in range(25)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(texts, items="x", N_Words="y")
    got = {r.doc_id: r for r in decontamination.with_benchmark_matches(docs, bench, pass_bytes=pass_bytes).collect()}
    for i, text in enumerate(texts):
        n, hit, found = _copied(text, items)
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (n, hit, found)
        assert got[i].contaminated == (hit > 0 and 20 * hit >= n)


def _shared_passages(text, item):
    """Start and end of each passage that a text shares with an item and that can't go on to either side."""
    words, other = ((t or "").lower().split() for t in (text, item))
    size, found = min(13, len(other)), set()
    for i in range(len(other) if size else 0):
        for j in range(len(words)):
            if i and j and other[i - 1] == words[j - 1]:
                continue
            n = 0
            while i + n < len(other) and j + n < len(words) and other[i + n] == words[j + n]:
                n += 1
            if n >= size:
                found.add((j, j + n))
    return found


@pytest.mark.parametrize("pass_bytes", [1 << 20, 100])
def test_matches_have_their_full_length(spark, documents, pass_bytes):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices("abcdef", k=n))) for i, n in enumerate([60, 40, 20, 13, 5])]
    texts = [" ".join([*rng.choices("abcdef", k=9), *items[i % 5][1].split()[i % 4 : 50 - i], *rng.choices("xyz", k=i)]) for i in range(20)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for r in decontamination.with_benchmark_matches(documents(texts, matches="x"), bench, pass_bytes=pass_bytes).collect():
        want = {(str(i), *place) for i, item in items for place in _shared_passages(r.text, item)}
        assert {tuple(m) for m in r.matches} == want and len(r.matches) == len(want)


def test_parts_of_a_benchmark_hold_every_window_once():
    words = [b"%d" % (i % 300) for i in range(1000)]
    items = [("a", words, 0), ("b", words[:40], 0), (None, [], 0)]
    parts = list(decontamination.in_parts(items, most_words=70))
    assert all(len({w for _, own, _ in part for w in own}) <= 70 for part in parts)
    starts = [(item, before + i) for part in parts for item, own, before in part for i in range(max(0, len(own) - 12))]
    assert sorted(starts) == [("a", i) for i in range(988)] + [("b", i) for i in range(28)]


def test_benchmark_may_be_empty(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    got = decontamination.with_benchmark_matches(documents(ODD), none)
    assert got.where("contaminated OR n_hit > 0").count() == 0 and got.count() == len(ODD)


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_definition(spark):
    for text in [*ODD[:7], "A b C d", "a b a b a b a b"]:
        assert near_duplicates.simhash((text or "").encode()) % 2**64 == _fingerprint(text)
    assert near_duplicates.simhash(b"a b c") == spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0]


def test_covering_masks_leave_no_pair_apart():
    from itertools import combinations

    masks = [m % 2**64 for m in near_duplicates.covering_masks(3)]
    for bits in combinations(range(64), 3):
        flipped = sum(1 << b for b in bits)
        assert any(not m & flipped for m in masks)


@pytest.mark.parametrize("bucket_limit", [20_000, 2])
def test_linked_fingerprints_equal_brute_force(spark, bucket_limit):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(25)})
    signed = [v - (v >> 63 << 64) for v in values]
    edges = near_duplicates.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bucket_limit=bucket_limit)
    got = {r.node: r.root for r in components.connected_components(edges).collect()}
    root = {v: v for v in signed}
    changed = True
    while changed:
        changed = False
        for a, x in zip(signed, values):
            for b, y in zip(signed, values):
                if (x ^ y).bit_count() <= 3 and root[b] < root[a]:
                    root[a], changed = root[b], True
    assert {v: got.get(v, v) for v in signed} == root


def test_a_long_chain_is_one_component(spark):
    chain = list(range(200))
    random.Random(4).shuffle(chain)
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")
    assert {r.root for r in components.connected_components(edges).collect()} == {0}


def test_one_document_of_a_group_stays(spark, documents):
    docs = documents(ODD, component_id="x")
    kept = {r.doc_id for r in near_duplicates.without_near_duplicates(docs).collect()}
    assert kept == {0, 3, 4, 5, 7}
    assert near_duplicates.without_near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_a_unique_id_are_told_apart(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (2, long), (None, "a b c d"), (None, "e f g h"), (None, "e f g h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, near_duplicates.without_near_duplicates(docs).collect()), key=str)
    assert kept == [(1, "a b c d"), (2, long), (None, "e f g h")]


def test_shards_are_even_whole_and_gapless(spark, documents):
    rng = random.Random(5)
    texts = ODD[:7] + ["copy " * 50] * 400 + ["x" * rng.randint(0, 900) for _ in range(1500)]
    rows = sharding.shard_by_bytes(documents(texts, Shard="x"), shards=5, stretch_bytes=20_000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = [0] * 5
    for s in range(5):
        own = [r for r in rows if r.shard == s]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        sizes[s] = sum(len((r.text or "").encode()) + 1 for r in own)
    assert max(sizes) - min(sizes) <= 2 * 901
    assert sharding.shard_by_bytes(documents(["a"]).limit(0)).count() == 0


def test_classifier_finds_held_out_toxic_texts(spark, documents):
    rng = random.Random(6)
    plain = [f"word{i}" for i in range(200)]
    texts, labels = [None, "", "word1"], [(0, 0), (1, 0), (2, 0), (None, 1), (99_999, 1)]
    for i in range(3, 700):
        toxic = i % 3 == 0
        texts.append(" ".join(rng.choices(plain, k=30) + [rng.choice(["vilething", "vileness", "nastyone"])] * toxic + rng.choices(plain, k=20)))
        labels.append((i, int(toxic)))
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    rows = toxicity.with_toxicity(documents(texts, toxicity="x"), marks, learn).collect()
    assert len(rows) == len(texts) and all(0 <= r.toxicity <= 1 for r in rows)
    held = [r for r in rows if r.doc_id > 2 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 3 == 0) for r in held]) > 0.95


def test_all_labels_outside_training_set_thresholds(spark, documents, monkeypatch):
    monkeypatch.setattr(toxicity, "CLASS_SAMPLE", 60)
    rng = random.Random(9)
    plain = [f"word{i}" for i in range(50)]
    # A made-up corpus in which one text in ten is Spanish: some 6 of each class in the sample, 40 outside.
    texts = [" ".join(rng.choices(plain, k=20) + ["vilething"] * (i % 2)) for i in range(900)]
    docs = documents(texts).withColumn("lang", F.when(F.col("doc_id") % 20 < 2, "es").otherwise("en"))
    marks = spark.createDataFrame([(i, i % 2) for i in range(900)], "doc_id long, toxic int")
    calibrated = []
    found = toxicity.thresholds

    def watched(scored, lang):
        calibrated.append((scored.count(), found(scored, lang)))
        return calibrated[-1][1]

    monkeypatch.setattr(toxicity, "thresholds", watched)
    rows = toxicity.with_toxicity(docs, marks).collect()
    assert [(n, sorted(own)) for n, (_, own) in calibrated] == [(900 - 120, ["en", "es"])]
    assert np.mean([r.toxic == bool(r.doc_id % 2) for r in rows]) > 0.95


def test_few_labels_are_shared_between_training_and_thresholds():
    rows = [Row(id=i, text="", lang="fr" if i < 72 else "en", label=1) for i in range(351)]
    used = toxicity.training_part(rows, {("fr", 1): 72, ("en", 1): 279})
    assert [sum(r.lang == k for r in used) for k in ("fr", "en")] == [72 - 30, 279 - 56]
    assert toxicity.training_part(rows, {("fr", 1): 1000, ("en", 1): 9000}) == rows


def test_without_labels_nothing_is_toxic(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.with_toxicity(documents(ODD), none).where("toxic").count() == 0


def test_rules_decide_urls_that_they_fit(spark):
    urls = {
        "http://WWW.Example.ORG/en/12?x#y": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "https://a.org/es/": ("a.org", "/es/", "org/", "allow"),
        "https://a.org": ("a.org", "", None, None),
        "x://b.com/de/1": ("b.com", "/de/1", "com/de/", "block"),
        "notexample.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, Host string")
    got = {r.url: r for r in url_filter.with_verdicts(pages).collect()}
    for url, (host, path, rule, verdict) in urls.items():
        assert (got[url].host, got[url].path, got[url].rule) == (host, path, rule)
        assert got[url].verdict == verdict if verdict else got[url].verdict in ("allow", "block")
    assert {r.verdict for r in url_filter.with_verdicts(pages, rules={}).collect()} == {"allow"}


# Made-up personal data and credentials.
PERSONAL = {
    "mail a@b.c_d@e.f or x@y": "email:5:10,email:10:16",
    "é 10.0.0.255 256.1.1.1 1.2.3.4.5.6.7.8": "ip:2:12,ip:23:30,ip:31:38",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112": "card:5:24",
    "call +49 (30) 123456-7.": "phone:5:22",
    "account GB82 WEST 1234 5698 7654 32": "iban:8:35",
    "account GB83 WEST 1234 5698 7654 32": "",
    "ES91 2100 0418 4502 0005 1332 BIC CAIXESBB": "iban:0:29",
    "AT611904300234573201 EUR 20": "iban:0:20",
    "AT61 1904 3002 3457 3201 GB82 WEST 1234 5698 7654 32": "iban:0:24,iban:25:52",
}


def test_personal_data_positions(spark, documents):
    texts = [*PERSONAL, *ODD, "1 " * 50_000, "a.b" * 20_000, "q@r.s " * 2_000]
    got = {r.doc_id: r.found for r in personal_data.with_personal_data(documents(texts)).select("doc_id", listed(F.col("spans")).alias("found")).collect()}
    assert [got[i] for i in range(len(PERSONAL))] == list(PERSONAL.values())
    assert got[len(texts) - 1].count("email") == 2_000 and got[len(texts) - 1].endswith("email:11994:11999")


def test_copied_secrets_are_told_from_live_ones(spark, documents):
    common, own = "AKIA" + "EXAMPLE0" * 2, "AKIA" + "OWNERKEY" * 2
    texts = [f"key {common}", f"{common} again", f"'{common}'", f"Password = '{own}'", "token: abc", "f" * 24, None]
    got = {r.doc_id: r.spans for r in secret_scan.with_secrets(documents(texts)).collect()}
    assert [(s.kind, s.start, s.end, s.owners, s.live) for s in got[0]] == [("access", 4, 24, 3, False)]
    assert [(s.kind, s.start, s.end, s.live) for s in got[3]] == [("assign", 0, 32, True), ("access", 12, 32, True)]
    assert got[4] == [] and got[6] == [] and got[5][0].kind == "hex"


def test_a_secret_in_many_texts_of_one_owner_is_an_example(spark, documents):
    # Made-up keys: one in twenty different texts, one in twenty copies of a text.
    pasted, copied = "AKIA" + "PASTED00" * 2, "AKIA" + "COPIED00" * 2
    docs = documents([f"page {i} {pasted}" for i in range(20)] + [f"page {copied}"] * 20).withColumn("source", F.lit("s"))
    got = {(s.value, s.documents, s.owners, s.live) for r in secret_scan.with_secrets(docs).collect() for s in r.spans}
    assert got == {(pasted, 20, 1, False), (copied, 1, 1, True)}
    header = "-----BEGIN PRIVATE KEY-----"
    keys = documents([f"{header} made up {i}" for i in range(20)]).withColumn("source", F.lit("s"))
    assert all(s.live for r in secret_scan.with_secrets(keys).collect() for s in r.spans)


def test_targets_are_capped_and_reshared():
    assert mixing.target_sizes([100, 100, 800], [5, 2, 1]) == [300.0, 300.0, 400.0]
    assert mixing.target_sizes([0, 10], [5, 2]) == [0.0, 10.0]
    assert mixing.target_sizes([], []) == []


def test_the_mix_meets_its_targets(spark, documents):
    rng = random.Random(7)
    texts = ODD[:7] + [" ".join(f"d{i}w{j}" for j in range(rng.randint(1, 300))) for i in range(7, 300)]
    docs = documents(texts).withColumn("source", F.when(F.col("doc_id") % 4 > 0, F.col("source")))
    plan = mixing.plan_mix(docs, block_words=16, shard_slots=100).collect()
    assert len(plan) == len(texts) and all(r.taken <= 3 * r["size"] for r in plan)
    for s in {r.source for r in plan}:
        own = [r for r in plan if r.source == s]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
    # The texts of the mix hold exactly the words that the plan takes.
    mixed = mixing.mix_documents(docs, block_words=16, shard_slots=100)
    assert mixed.columns == docs.columns
    words = {}
    for r in mixed.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {r.doc_id: r.taken for r in plan if r.taken}
    # Each row is one unbroken passage of its document.
    assert all(r.text in texts[r.doc_id] for r in mixed.collect())
    assert mixing.plan_mix(docs.limit(0)).count() == 0
    # The blocks of the mix hold the same words, each slot at most a block of one source.
    held, slots = {}, {}
    for r in mixing.mixed_blocks(docs, block_words=16, shard_slots=100).collect():
        held[r.doc_id] = held.get(r.doc_id, 0) + r.end - r.start
        slots.setdefault((r.shard, r.slot), []).append((r.source, r.end - r.start))
    assert held == words
    assert all(sum(n for _, n in own) <= 16 and len({s for s, _ in own}) == 1 for own in slots.values())
    assert max(slot for _, slot in slots) < 100


def test_block_order_is_a_permutation():
    for n in (1, 2, 3, 16, 17, 1000):
        order = mixing.permuted(np.arange(n), n, (5, n))
        assert sorted(order) == list(range(n)) and (mixing.permuted(order, n, (5, n), back=True) == np.arange(n)).all()
    n = 5_000_000_000
    some = np.random.default_rng(1).integers(0, n, 10_000)
    order = mixing.permuted(some, n, (1, 2))
    assert order.min() >= 0 and order.max() < n and (mixing.permuted(order, n, (1, 2), back=True) == some).all()


def test_draws_of_all_output_shards_use_all_slots():
    small = mixing.Slots.of([10_000, 777, 0, 5], [15_000.0, 2331.0, 0.0, 3.4], 16, 50, 9)
    drawn = [small.drawn(shard) for shard in range(small.shards)]
    assert (np.sum([c for c, _ in drawn], axis=0) == small.slots).all()
    assert all(c.sum() == 50 for c, _ in drawn[:-1])
    assert all((before == np.sum([c for c, _ in drawn[:i]], axis=0)).all() for i, (_, before) in enumerate(drawn))
    # Billions of blocks cost a task no more than its own output shard.
    large = mixing.Slots.of([640_000_000_000, 1_000_000], [960_000_000_000.0, 2_200_000.0], 128, 65_536, 9)
    assert large.rows(large.shards // 2).num_rows == 65_536


def test_the_mix_takes_rows_without_a_unique_id(spark, documents):
    texts = [" ".join(f"d{i}w{j}" for j in range(40)) for i in range(60)]
    docs = documents(texts).withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.lit(7)))
    taken = {r.source: r.n for r in mixing.plan_mix(docs, block_words=8).groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    words, uses = dict.fromkeys(taken, 0), {}
    for r in mixing.mix_documents(docs, block_words=8).collect():
        words[r.source] += len(r.text.split())
        for word in r.text.split():
            uses[word] = uses.get(word, 0) + 1
    assert words == taken and max(uses.values()) <= 3


def test_token_counts_equal_greedy_longest_match(spark, documents):
    rng = random.Random(8)
    vocabulary = {bytes(rng.choices(b"abc ", k=rng.randint(1, 5))) for _ in range(40)}

    def greedy(word):
        n = 0
        while word:
            size = next(k for k in range(len(word), 0, -1) if k == 1 or word[:k] in vocabulary)
            word, n = word[size:], n + 1
        return n

    counter = token_counts.LongestMatchCounter(vocabulary)
    for _ in range(500):
        word = bytes(rng.choices(b"abcd ", k=rng.randint(0, 20)))
        assert counter.count(word) == greedy(word)
    got = {r.doc_id: r for r in token_counts.with_token_counts(documents(["ab cab", *ODD]), sorted(vocabulary)).collect()}
    assert got[0].n_tokens == greedy(b"ab") + greedy(b" cab") and got[0].n_pieces == 2
    assert got[1].n_tokens == got[2].n_tokens == 0 and got[8].n_bytes == 150_000
