"""Language model, quality, fingerprints, personal data and archives on small rows."""

import gzip
import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartflow.llm import bytetext, fingerprints, pii, ppm, quality, warc
from pyspark.sql import functions as F

ODD = [None, "", " \n\t", "a", "A a A a", "été Été", "x" * 50_000, "word " * 20_000]


def _trie(texts):
    symbols, rows = ppm._symbols(*bytetext.text_bytes(pa.array(texts, pa.string())))
    keys, counts = ppm._counted(ppm._grams(symbols, rows)[0])
    grams = []
    for order in range(ppm.ORDER, -1, -1):
        keys, counts = ppm._counted(keys & np.uint64((1 << 8 * (order + 1)) - 1), counts)
        grams.insert(0, (keys, counts))
    return ppm.Trie(grams)


@pytest.mark.parametrize("texts", [["abab cab", "b a", "abba"], []])
def test_symbol_probabilities_sum_to_one_after_any_context(texts):
    trie = _trie(texts)
    for context in (b"\n\n\n\n\n", b" abab", b"zzzzz", b"zzzab", b"zz ba"):
        keys = np.array([int.from_bytes(context + bytes([s]), "big") for s in range(256)], np.uint64)
        assert abs((10 ** trie.score(keys)).sum() - 1) < 1e-5


def _plain_ppm(texts: list[str], text: str, order: int) -> float:
    """The same model, symbol by symbol over dictionaries."""
    seen: dict[bytes, Counter] = {}
    streams = [b"\n" * order + " ".join(t.split()).encode() + b"\n" for t in texts]
    for s in streams:
        for i in range(order, len(s)):
            for k in range(order + 1):
                seen.setdefault(s[i - k:i], Counter())[s[i]] += 1
    s, total = b"\n" * order + " ".join(text.split()).encode() + b"\n", 0.0
    for i in range(order, len(s)):
        ruled_out: set[int] = set()
        for k in range(order, -1, -1):
            here = {b: n for b, n in seen.get(s[i - k:i], {}).items() if b not in ruled_out}
            if not here:
                continue
            weight = 2 * sum(here.values())
            if s[i] in here:
                total += math.log10((2 * here[s[i]] - 1) / weight)
                break
            total += math.log10(len(here) / weight)
            ruled_out |= set(here)
        else:
            total -= math.log10(256 - len(ruled_out))
    return total


@pytest.mark.parametrize("nodes", [1 << 20, 30])
def test_language_model_equals_plain_statements(documents, nodes):
    rng = random.Random(2)
    words = ["the", "cat", "sat", "mat", "été", "on", "a"]
    texts = [*ODD[:6], *[" ".join(rng.choice(words) for _ in range(rng.randrange(12))) for _ in range(30)]]
    docs = documents([(i, t, None, None) for i, t in enumerate(texts)])
    got = {r.doc_id: r for r in ppm.score(docs, F.col("doc_id") % 3 != 0, max_nodes=nodes,
                                           max_words=nodes).collect()}
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    learnt = [t for i, t in enumerate(lower) if i % 3]
    counts = Counter(w for t in learnt for w in [*t.split(), None])
    size, distinct = sum(counts.values()), len(counts)
    for i, t in enumerate(lower):
        tokens = [*t.split(), None]
        base = sum(math.log10((counts[w] + 1) / (size + distinct + 1)) for w in tokens)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), size)
        assert abs(r.base_score - base) < 1e-9
        assert abs(r.score - _plain_ppm(learnt, t, ppm.ORDER)) < 1e-3
    assert ppm.score(docs.limit(0), F.lit(True)).count() == 0
    untrained = ppm.score(docs.where("doc_id = 3"), F.lit(False)).first()
    assert untrained.train_tokens == 0 and abs(untrained.score + 2 * math.log10(256)) < 1e-5


def test_parts_of_the_trie_never_cut_a_context():
    rng = random.Random(4)
    keys = sorted((rng.randrange(6) << 8 for _ in range(200)))
    batches = [pa.record_batch([pa.array([0] * len(k)), pa.array(k, pa.int64()), pa.array([1] * len(k))], ["kind", "key", "n"])
               for k in (keys[i:i + 7] for i in range(0, 200, 7))]
    for least in (1, 50, 1000):
        parts = [t.column("key").to_pylist() for t in ppm._whole_parts(iter([batches[0].slice(0, 0), *batches]), least)]
        assert sum(parts, []) == keys
        assert all(a[-1] != b[0] for a, b in zip(parts, parts[1:]))
        assert (len(parts) > 1) == (least < 1000)


def test_counts_are_whole_whichever_counter_was_just_given_out():
    texts = ["a b c d e f g h", "aa", "a a a a", "b c", "x y z", "a"]
    batches = [pa.record_batch([pa.array([t]), pa.array([True])], ["text", "learn"]) for t in texts]

    def totals(flush, last):
        found = Counter()
        for b in ppm._batch_counts(iter(batches[:last]), flush):
            for r in b.to_pylist():
                found[r["kind"], r["key"]] += r["n"]
        return found

    for last in range(len(texts) + 1):
        whole = totals(10**6, last)
        assert sum(n for (kind, _), n in whole.items() if kind == ppm._WORD) == sum(len(t.split()) for t in texts[:last])
        assert all(totals(flush, last) == whole for flush in range(30))


def test_additive_model_ranks_held_out_texts(spark, documents):
    rng = random.Random(3)
    good = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]

    def text(label):
        if label:
            return " ".join(rng.choice(good) for _ in range(60)) + "."
        return " ".join([rng.choice(good)] * 60) if rng.random() < 0.5 else " | ".join(rng.choice(good) for _ in range(60))

    rows = [(i, text(i % 4 != 0), None, None) for i in range(400)]
    docs = documents(rows + [(1000 + i, t, None, None) for i, t in enumerate(ODD)])
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(5000, 1), (1, None), (2, 7)],
                                   "doc_id bigint, quality int")
    got = {r.doc_id: r for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert len(got) == 408 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    held = [(got[i].score, i % 4 != 0) for i in range(300, 400)]
    assert min(s for s, y in held if y) > max(s for s, y in held if not y)
    assert got[1000].score == got[1001].score
    empty = quality.score(docs, quality.train(docs, labels.limit(0)))
    assert {round(r.score, 6) for r in empty.collect()} == {0.5}


def test_sketches_estimate_containment_of_unequal_texts(documents):
    rng = random.Random(4)
    long = [f"w{rng.randrange(10**6)}" for _ in range(20_000)]
    texts = [*ODD, " ".join(long), " ".join(long[5000:7000]), " ".join(f"v{i}" for i in range(3000))]
    rows = {r.doc_id: r.s for r in fingerprints.add_sketch(documents(
        [(i, t, None, None) for i, t in enumerate(texts)]), "text", "s").collect()}
    assert rows[0] == rows[1] == rows[2] == [] and all(rows[i] for i in range(3, len(texts)))
    table = documents([(0, None, None, None)]).select(*[F.lit(rows[len(ODD) + i]).cast("array<bigint>").alias(n)
                                                        for i, n in enumerate("abc")], F.array().cast("array<bigint>").alias("e"))
    def c(a, b):
        return fingerprints.containment(F.col(a), F.col(b))

    got = table.select(c("a", "b"), c("a", "c"), c("e", "e"), c("a", "e")).first()
    assert got[0] > 0.97 and tuple(got[1:]) == (0, 1, 0)


def test_short_texts_are_found_in_long_ones(documents):
    rng = random.Random(7)
    words = [f"w{rng.randrange(5000)}" for _ in range(3000)]
    parts = [words[i:i + n] for n in (10, 12, 40, 400) for i in rng.sample(range(2500), 25)]
    mixed = [words[i:i + 300] + [f"v{i}-{k}" for k in range(300)] for i in range(0, 2500, 100)]

    def shingles(text):
        return {tuple(text[i:i + 5]) for i in range(len(text) - 4)}

    texts = documents([(i, " ".join(t), None, None) for i, t in enumerate([*parts, *mixed])])
    long = fingerprints.add_sketch(documents([(0, " ".join(words), None, None)]), "text", "b").select("b")
    found = fingerprints.add_sketch(texts, "text", "a").crossJoin(long).select(
        "doc_id", fingerprints.containment(F.col("a"), F.col("b")).alias("c")).collect()
    for r in found:
        own = shingles([*parts, *mixed][r.doc_id])
        exact = len(own & shingles(words)) / len(own)
        assert r.c == exact == 1 if r.doc_id < len(parts) else abs(r.c - exact) < 0.25


def _plain_identifiers(text: str) -> list:
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    found = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and pii.luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_plain_identifiers_equal_their_patterns():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice("a1.@ +-2b3(") for _ in range(30))
        assert pii.identifiers(text) == _plain_identifiers(text)
    assert pii.identifiers("pay 4111 1111 1111 1111 now") == [(4, 2, 23)]


def test_disguised_identifiers_map_back_to_the_source(documents):
    # Made-up addresses and numbers, disguised for this test.
    cases = {"mail jo [at] example [dot] com now": "jo [at] example [dot] com", "jо@exаmple.com": "jо@exаmple.com",
             "jo dot doe at example dot com.": "jo dot doe at example dot com", "from １９２.168.0.1 x": "１９２.168.0.1",
             "+1 five five five oh one two three four five six!": "+1 five five five oh one two three four five six",
             "host 192 dot 168 dot 0 dot 1 is up": "192 dot 168 dot 0 dot 1", "host 192[.]168[.]0[.]1": "192[.]168[.]0[.]1",
             "ping one nine two dot 168 dot zero dot one now": "one nine two dot 168 dot zero dot one",
             "server at 10.one.two.3": "10.one.two.3", "john @ example.com": "john @ example.com",
             "call +1 five five five 123 four five six seven.": "+1 five five five 123 four five six seven",
             "call +1 (five five five) one two three 4567": "+1 (five five five) one two three 4567",
             "john@example[.]com": "john@example[.]com"}
    clean = ["look at example.com", "meet at noon. dot", "one two three", "Привет мир", "meet @ 5.30", "1. one 2. two 3. three 4. four",
             "server two has 3 dots", "look at that dot on paper", "stayed at home dot dot", "arrive at noon dot Bring", *ODD]
    texts = [*cases, *clean, "jo@example.com and jo at example dot com"]
    got = {r.doc_id: r.pii for r in pii.find(documents([(i, t, None, None) for i, t in enumerate(texts)])).collect()}
    for i, (text, hidden) in enumerate(cases.items()):
        assert [text[s.start:s.end] for s in got[i]] == [hidden] and got[i][0].disguised
    assert all(got[len(cases) + i] == [] for i in range(len(clean)))
    assert [s.disguised for s in got[len(texts) - 1]] == [False, True]


def _pages(spark):
    # Made-up pages; 3 and 5 repeat page 2, and short payloads never revisit.
    long = "<p>é page</p>" * 30
    rows = [(1, "http://a/1", "short"), (2, "http://a/2", long), (3, "http://a/3", long), (4, None, None),
            (5, "http://a/\r\n5", long), (6, "http://a/6", "short"), (7, "http://a/7", "z\r\n\r\n" * 90_000)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_archives_return_every_page(spark, tmp_path):
    pages = _pages(spark)
    warc.register(spark)
    folder = str(tmp_path / "archive")
    warc.page_records(pages).write.format("warc").mode("append").save(folder)
    got = {int(r.record_id): r for r in spark.read.format("warc").load(folder).collect()}
    assert len(got) == 7 and {k for k, r in got.items() if r.record_type == "revisit"} == {3, 5}
    for p in pages.collect():
        payload, r = (p.html or "").encode(), got[p.page_id]
        assert (r.payload_length, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.payload, r.refers_to) == ((None, "2") if p.page_id in (3, 5) else (payload, None))
    revisits = spark.read.format("warc").load(folder).where("record_type = 'revisit'")
    assert revisits.count() == 2 and revisits.where("refers_to = '2'").count() == 2
    heads = spark.read.format("warc").option("payload", "false").load(folder)
    assert heads.where("payload is not null").count() == 0 and heads.count() == 7


def test_pages_without_a_key_have_no_record_id(spark, tmp_path):
    same = "the same text " * 20
    pages = spark.createDataFrame([(None, "u", same), (3, "u", same), (2, "u", same), (3, "u", "x" * 200), (None, None, None)],
                                  "page_id bigint, url string, html string")
    warc.register(spark)
    warc.page_records(pages).write.format("warc").mode("append").save(str(tmp_path / "a"))
    got = spark.read.format("warc").load(str(tmp_path / "a")).collect()
    assert sorted((r.record_id or "", r.record_type, r.refers_to or "") for r in got) == [
        ("", "response", ""), ("", "response", ""), ("2", "response", ""), ("3", "response", ""), ("3", "revisit", "2")]


def test_long_texts_take_linear_time():
    start = time.process_time()
    for part in ("a-", "a ", "@ ", " at ", "a@b ", " ", "a at b dot ", "(at)", "dot ", "one ", "1 dot "):
        pii.spans(part * (300_000 // len(part)) + " @")
    assert time.process_time() - start < 30


def test_archives_of_other_tools_are_read(spark, tmp_path):
    row = dict(record_type="response", url="u", refers_to=None, payload_digest=None, payload_length=None)
    records = [warc.record(row | {"record_id": str(i), "payload": b"x" * i * 1000}) for i in range(60)]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    warc.register(spark)
    got = spark.read.format("warc").load(str(tmp_path)).collect()
    assert {int(r.record_id): len(r.payload) for r in got} == {i: i * 1000 for i in range(60)}
    assert gzip.decompress(warc.member(records[3])) == records[3]


def test_headers_of_any_length_are_read(spark, tmp_path):
    # Made-up pages with random urls that stay long when compressed.
    rng = random.Random(5)
    urls = ["http://a/" + "".join(rng.choice("abcdefghijklmnop0123456789") for _ in range(n)) for n in (16_200, 70_000, 5)]
    pages = spark.createDataFrame([(i, u, f"page {i} " * 3000) for i, u in enumerate(urls)],
                                  "page_id bigint, url string, html string")
    warc.register(spark)
    own, other = str(tmp_path / "own"), tmp_path / "other"
    warc.page_records(pages).write.format("warc").mode("append").save(own)
    other.mkdir()
    row = dict(record_id="0", record_type="response", url="u", refers_to=None, payload_digest=None, payload_length=None)
    cookie = b"HTTP/1.1 200 OK\r\nSet-Cookie: " + urls[1].encode() + b"\r\nContent-Length: 3\r\n\r\nabc"
    head = warc.record(row | {"payload": b""}).split(b"Content-Length")[0]
    (other / "a.warc.gz").write_bytes(gzip.compress(head + b"Content-Length: %d\r\n\r\n" % len(cookie) + cookie + b"\r\n\r\n"))
    for payload in ("true", "false"):
        got = spark.read.format("warc").option("payload", payload).load(own).collect()
        assert {int(r.record_id): r.url for r in got} == dict(enumerate(urls))
        assert {r.payload_length for r in got} == {21_000}
        assert {r.payload for r in got} == ({f"page {i} ".encode() * 3000 for i in range(3)} if payload == "true" else {None})
        r = spark.read.format("warc").option("payload", payload).load(str(other)).first()
        assert (r.payload_length, r.payload) == (3, b"abc" if payload == "true" else None)


def test_empty_archive(spark, tmp_path):
    warc.register(spark)
    folder = str(tmp_path / "none")
    warc.page_records(_pages(spark).limit(0)).write.format("warc").mode("append").save(folder)
    assert spark.read.format("warc").load(folder).count() == 0
