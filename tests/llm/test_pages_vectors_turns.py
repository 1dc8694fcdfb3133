"""Main text of pages, vector clusters and conversation repair against plain Python."""

import random

import pytest
from reference import cheapest_repair, nearest_centroids, turn_faults

from cartflow.llm import conversation_repair, main_text, vector_clusters

MENU = "<div>Home</div><div>About our shop</div><div>Terms &amp; returns</div>"


def _longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


@pytest.mark.parametrize("table_bits", [1 << 31, 6])
def test_shared_lines_are_a_longest_common_subsequence(monkeypatch, table_bits):
    monkeypatch.setattr(main_text, "_TABLE_BITS", table_bits)
    dice = random.Random(1)
    for _ in range(1500):
        a, b = ([dice.randrange(4) for _ in range(dice.randrange(12))] for _ in range(2))
        found = sorted(main_text.shared(a, b))
        rest = iter(b)
        assert len(found) == len(set(found)) == _longest(a, b) and all(a[i] in rest for i in found)


def test_main_text(spark):
    article = "<article><h1>A title</h1><p>First &lt;b&gt;\n  line<br>goes on.<p>Second.</article>"
    pages = [
        (1, "http://plain.example/a/1", f"<body>{MENU}<p>Only here, a longer story about one thing.</p></body>"),
        (2, "http://plain.example/a/2", f"<body>{MENU}<p>And this is another story, told at length.</p></body>"),
        # A copy of page 1 is no reason to delete the story from both.
        (3, "http://plain.example/a/1b", f"<body>{MENU}<p>Only here, a longer story about one thing.</p></body>"),
        (4, "http://marked.example/1", f"<nav><li>Menu</li></nav><div class='ad x'>Buy</div>{article}<footer>(c)</footer>"),
        (5, "http://marked.example/2", f"<script>var a='<p>no</p>';</script>{article}<section id=comments><p>Nice!</section>"),
        (6, None, "<p>No address</p>"), (7, "http://null.example/", None), (8, "http://alone.example/", "1 < 2 <b>bold"),
        (8, "http://alone.example/", "1 < 2 <b>bold"), (9, "http://open.example/", "<div class=menu>Menu<article><p>Text</article>")]
    table = spark.createDataFrame(pages, "page_id int, url string, html string").selectExpr("*", "'x' AS __template_", "1 AS main_text")
    found = [(r.page_id, r.main_text) for r in main_text.extract(table).collect()]
    story = "Only here, a longer story about one thing."
    marked = "A title\nFirst <b> line goes on.\nSecond."
    assert sorted(found) == [(1, story), (2, "And this is another story, told at length."), (3, story), (4, marked), (5, marked),
                             (6, "No address"), (7, ""), (8, "1 < 2 bold"), (8, "1 < 2 bold"), (9, "Text")]
    assert main_text.extract(table.limit(0)).count() == 0


def test_very_long_and_broken_pages_take_linear_time():
    for part in ("<a '", "<p>x", "<div>x", "<script ", "</p>", "<", "<!--"):
        main_text.lines(part * 100_000)


def test_vector_clusters(spark):
    dice = random.Random(3)
    rows = [(i, [dice.gauss(i % 5, 0.3) for _ in range(64)]) for i in range(300)]
    rows += [(i + 1000, rows[0][1]) for i in range(40)]  # ties
    rows += [(2000, None), (2001, [1.0] * 63), (2002, [None] + [1.0] * 63), (2003, [float("nan")] * 64), (2004, [float("inf")] * 64)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = vector_clusters.cluster(table, k=12, rounds=3).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == nearest_centroids(rows, 12, 3)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(o.distance for o in found if o.cluster == r.cluster)
    assert vector_clusters.cluster(table.limit(0)).count() == 0


def _conversations():
    """Invented turns with faults of every kind."""
    dice = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "", "tool"]
    made = {0: []}
    for c, n in enumerate([1, 2, 3, 5, 8, 8, 8, 13, 40, 150, 400], 1):
        start = dice.randrange(2)
        made[c] = [(roles[(start + i) % 2] if dice.random() < 0.8 else dice.choice(roles),
                    dice.choice(["Yes.", " ", f"{i}. ", f"number {i}", f"{i}?", f"{i}!", f"{i} is it."])) for i in range(n)]
    made[20] = [("tool", f"{i}.") for i in range(130)]  # every turn can take either role, so no cost vector settles
    return made


@pytest.mark.parametrize("block_rows", [20_000, 37])
def test_conversation_repair(spark, monkeypatch, block_rows):
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", block_rows)
    made = _conversations()
    rows = [(c, i, *turn) for c, turns in made.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    parts = {}
    for r in sorted(conversation_repair.repair(table).collect(), key=lambda r: r.block):
        parts.setdefault(r.conv_id, []).append(r)
    assert set(parts) == {c for c, turns in made.items() if turns}
    for c, found in parts.items():
        assert (sum(r.cost for r in found), "".join(r.edits for r in found)) == cheapest_repair(made[c]), c
        faults = [f for _, _, f in turn_faults(made[c])]
        for kind in ("blank", "duplicate", "truncated"):
            assert sum(r[kind] for r in found) == faults.count(kind)
        first = [role[:1] for role, _ in made[c]]
        assert sum(r.illegal for r in found) == sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:]))
        turns = [t for r in found for t in r.repaired]
        roles = [t.role for t in turns]
        roles = roles[1:] if roles[:1] == ["system"] else roles
        assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_conversation_repair_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (None, 1, "user", "Hi.")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {r.conv_id: r.edits for r in conversation_repair.repair(table).collect()}
    assert found == {1: "DKDI", None: "KI"}
    assert conversation_repair.repair(table.limit(0)).count() == 0
