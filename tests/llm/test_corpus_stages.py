"""Language ID, line dedup, near duplicates, decontamination and packing on small rows."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import reference

from cartflow.llm import (bytetext, decontaminate, language_id, line_dedup, packing, simhash_dedup,
                          tokens)
from cartflow.operators import components

ODD = [None, "", " \n\t", "a", "A a A a", "1234 !!", "été Été", "x" * 50_000, "word " * 20_000]


def _sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_language_id_on_held_out_rows(documents):
    rng = random.Random(1)
    words = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["zwölf", "boxkämpfer", "jagen", "quer"]}
    rows = [(i, _sentence(rng, words[lang], 30), lang, "s") for i in range(80) for lang in [rng.choice(["aa", "bb"])]]
    docs = documents(rows)
    model = language_id.train(docs.where("doc_id < 60"))
    found = language_id.identify(docs.where("doc_id >= 60"), model).collect()
    assert all(r.lang_pred == r.lang and not r.rejected and 0 < r.score <= 1.0001 for r in found)
    odd = documents([(i, t, None, None) for i, t in enumerate([*ODD, "Привет мир, как дела сегодня " * 5])])
    got = {r.doc_id: r for r in language_id.identify(odd, model).collect()}
    assert len(got) == len(ODD) + 1
    assert all((got[i].lang_pred, got[i].score, got[i].rejected) == ("und", 0.0, True) for i in (0, 1, 2, 5))
    assert got[len(ODD)].rejected


def test_language_id_without_labels_or_rows(documents):
    docs = documents([(1, "some text", None, None)])
    model = language_id.train(docs)
    assert language_id.identify(docs, model).first().lang_pred == "und"
    assert language_id.identify(docs.limit(0), model).count() == 0


def test_output_columns_replace_input_columns_of_the_same_name(documents):
    docs = documents([(1, "some text", "en", None, 5.0, [9])], ", score double, boilerplate array<int>")
    found = language_id.identify(docs, language_id.train(docs))
    assert found.columns.count("score") == 1 and found.first().score <= 1
    cleaned = line_dedup.drop_boilerplate(docs)
    assert cleaned.first().boilerplate == [9] and cleaned.columns[:-1] == docs.columns


def test_lines_on_many_pages_of_a_site_go(documents):
    rows = [(i, f"Menu | Home\n\nstory {i} here\nshared by site", "en", "a") for i in range(10)]
    rows += [(20 + i, f"Menu | Home\nother {i}", "en", "b") for i in range(3)]
    rows += [(30, None, None, None), (31, "Menu | Home", None, None), (32, "", "en", "a"), (33, "Menu | Home", "en", "a")]
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(documents(rows), max_ratio=0.3, min_pages=5).collect()}
    assert len(got) == len(rows)
    assert got[3].text == "\nstory 3 here" and got[3].removed_lines == 2
    assert got[0].text == rows[0][1]  # the first page keeps its lines
    assert got[20].text == "Menu | Home\nother 0"  # three pages are too few to tell
    assert got[30].text is None and got[31].text == "Menu | Home" and got[32].text == "" and got[33].text == ""


def test_copies_of_one_page_do_not_make_its_lines_boilerplate(documents):
    rows = [(i, "only story\nits second line", "en", "a") for i in range(50)]
    rows += [(100 + i, f"page {i}", "en", "a") for i in range(60)]
    assert line_dedup.drop_boilerplate(documents(rows)).where("removed_lines > 0").count() == 0


def test_lines_above_the_ratio_stay_once(documents):
    """Random pages of three sites, of which one is mostly menu, against plain Python."""
    rng = random.Random(6)
    lines = {site: [f"{site} line {i}" for i in range(60)] for site in "abc"}
    rows = []
    for i in range(400):
        site = rng.choice("aaabbc")
        text = [rng.choice(lines[site]) for _ in range(3)] + [f"own {rng.randrange(300)}", " "]
        rows.append((i, "\n".join([f"menu {k}" for k in range(30 if site == "b" else 2)] + text), "en", site))
    rows += [(400 + i, *rows[7][1:]) for i in range(50)]
    pages = {}
    for key, text, _, site in rows:
        pages.setdefault(site, {}).setdefault(text, key)
    want = {}
    for key, text, _, site in rows:
        kept = []
        for line in text.split("\n"):
            having = [k for t, k in pages[site].items() if line in t.split("\n")]
            common = len(having) >= 5 and len(having) > 0.06 * len(pages[site])
            if not line.strip() or not common or key == min(having):
                kept.append(line)
        want[key] = "\n".join(kept)
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(documents(rows), max_ratio=0.06).collect()}
    assert got == want


def test_near_duplicate_groups_match_comparing_every_pair(documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = list(ODD)
    for _ in range(25):
        base = _sentence(rng, words, 200).split()
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(200)] = "changed"
            texts.append(" ".join(copy))
    docs = documents([(i, t, None, None) for i, t in enumerate(texts)] + [(3, "a", None, None)])
    got = simhash_dedup.near_duplicates(docs).collect()
    prints = {i: reference.simhash(t, 4) for i, t in enumerate(texts)}
    assert all(r.simhash & (2**64 - 1) == prints[r.doc_id] for r in got) and len(got) == len(texts) + 1
    assert {r.doc_id: r.component_id for r in got} == reference.groups(prints, 4)
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == set(reference.groups(prints, 4).values())


@pytest.mark.parametrize("shard_rows", [50, 4096])
def test_links_connect_all_close_fingerprints(spark, shard_rows):
    rng = np.random.default_rng(2)
    centre = rng.integers(-2**63, 2**63, 40)
    x = {int(c) for c in centre}
    for c in centre[:5]:  # groups of many near copies of one value
        for _ in range(150):
            x.add(int(np.bitwise_xor.reduce([c, *(np.int64(1) << rng.integers(0, 63, 3))])))
    prints = spark.createDataFrame([(v,) for v in x], "simhash bigint")
    got = {r.node: r.component for r in components.components(simhash_dedup.links(prints, 4, shard_rows)).collect()}
    want = reference.groups({v: v & (2**64 - 1) for v in x}, 4)
    assert {v: got.get(v, v) for v in x} == want


def test_close_pairs_finds_every_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    x = np.concatenate([base ^ (np.uint64(1) << rng.integers(0, 63, 60).astype(np.uint64)) for _ in range(20)])
    i, j = simhash_dedup.close_pairs(x, 4)
    want = {(a, b) for a in range(len(x)) for b in range(a + 1, len(x)) if (int(x[a]) ^ int(x[b])).bit_count() <= 4}
    assert {(min(p), max(p)) for p in zip(i.tolist(), j.tolist())} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a bigint, b bigint")
    got = {r.node: r.component for r in components.components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_benchmark_matches_equal_trying_every_window(spark, documents):
    rng = random.Random(9)
    words = ["The", "cat", "sat", "on", "a", "mat", "é1", "x2"]
    items = {i: _sentence(rng, words, rng.choice([3, 9, 10, 14, 30])) for i in range(12)}
    items |= {50: None, 51: "", 52: "...", 53: items[0]}
    texts = [*ODD] + [_sentence(rng, words, rng.randrange(40)) for _ in range(60)]
    texts += [_sentence(rng, words, 5) + ", " + items[k].upper() + "! " + items[k] for k in range(12)]
    docs = documents([(i, t, None, None) for i, t in enumerate(texts)])
    bench = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    for block in (50, 10**6):  # several small blocks find what one block finds
        found = decontaminate.find_matches(docs, bench, block_chars=block).withColumn(
            "hit", decontaminate.hit_words(decontaminate.F.col("matches"))).collect()
        for r in found:
            want = reference.benchmark_hits(texts[r.doc_id], {k: v for k, v in items.items() if v})
            assert (r.n_words, r.hit, {int(m.item_id) for m in r.matches}) == want
    long = next(r for r in found if r.doc_id == len(texts) - 1)
    assert max(m.n_words for m in long.matches) >= len(items[11].split())
    assert decontaminate.drop_contaminated(docs, bench).columns == docs.columns
    assert decontaminate.find_matches(docs, bench.limit(0)).where("size(matches) > 0").count() == 0


def test_cached_words_give_the_tokenizer_s_ids(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = tokens.WordEncoder(f.read())
    rng = random.Random(4)
    parts = [*"aAsStlvremd''' \n\t éß12½٣-,.!日🙂Ж\x1c\x85_", "<|endoftext|>", "'ll", "'re", "  "]
    for _ in range(400):
        texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(rng.randrange(6))]
        ids, at = encoder.encode(*bytetext.text_bytes(pa.array(texts, pa.string())))
        want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)] if texts else []
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == want


def test_packed_pieces_restore_every_document(documents, tokenizer_file):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs = documents([(i, t, None, None) for i, t in enumerate([*ODD, *["some words here"] * 50])])
    stored = tokens.pieces(docs, tokenizer_file).persist()
    rows = packing.pack(stored, group_pieces=40).collect()
    whole, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        whole[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length <= 4096 and (r.piece == 0 or r.length == 1024)
    for r in docs.collect():
        got = [i for _, part in sorted(whole[r.doc_id].items()) for i in part]
        assert got == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    stored.unpersist()


def test_exchanges_improve_on_the_best_fit_start():
    sizes = np.array([5, 4, 3, 3, 3, 2])  # best fit takes 5 + 4, 3 + 3 + 3 and 2
    assert len(set(packing.best_fit(sizes, 10).tolist())) == 3
    assert len(set(packing.pack_group(sizes, 10).tolist())) == 2
    rng = np.random.default_rng(1)
    for _ in range(50):
        sizes = rng.integers(1, 40, 60)
        bins = packing.pack_group(sizes, 64)
        assert np.bincount(bins, weights=sizes).max() <= 64
        assert len(set(bins.tolist())) <= len(set(packing.best_fit(sizes, 64).tolist()))


def test_packing_ends_when_no_exchange_is_left():
    """Groups small enough to find the least possible number of sequences by trying all."""
    def least(sizes, capacity):
        best = len(sizes)

        def place(i, rooms):
            nonlocal best
            if len(rooms) >= best:
                return
            if i == len(sizes):
                best = len(rooms)
                return
            for k, room in enumerate(rooms):
                if room >= sizes[i] and room not in rooms[:k]:
                    place(i + 1, [*rooms[:k], room - sizes[i], *rooms[k + 1:]])
            place(i + 1, [*rooms, capacity - sizes[i]])

        place(0, [])
        return best

    rng = random.Random(2)
    more = 0
    for _ in range(150):
        sizes = sorted((rng.randrange(5, 60) for _ in range(rng.randrange(1, 12))), reverse=True)
        bins = packing.pack_group(np.array(sizes), 100)
        assert np.bincount(bins, weights=sizes).max() <= 100
        more += len(set(bins.tolist())) - least(sizes, 100)
    assert more <= 2
    mid = np.random.default_rng(1).integers(250, 421, 1000)
    assert len(set(packing.pack_group(mid, 1024).tolist())) <= 330
    assert len(packing.pack_group(np.zeros(0, np.int64), 1024)) == 0
