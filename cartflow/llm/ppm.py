"""Language-model scores by prediction by partial matching over bytes.

A trie of byte contexts is counted over the training documents.  A symbol is
predicted by the longest context that the trie knows; if it never followed
there, the model escapes to the next shorter context and no longer considers
the symbols it has ruled out.  A symbol seen c times in a context weighs 2c - 1
there and the escape weighs as much as the context has distinct symbols.  The score of a text is the log10 probability of its words,
joined by single blanks, and of its end.

A symbol's probability depends only on the few bytes before it, so every
distinct n-gram is scored once, in parts of the trie that share their nearest
context.  Texts add up the scores of their n-grams: frequent ones are looked up
in the worker, all others by a join, so the trie may grow with the corpus.

A smoothed count of whole words is scored beside it as a baseline.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow import config
from cartflow.llm import bytetext

ORDER = 5           # bytes of context
MAX_NODES = 3 << 19  # an n-gram is frequent if it makes up 1 / MAX_NODES of the corpus
MAX_WORDS = 1 << 20  # a word is frequent if it makes up 1 / MAX_WORDS of the corpus
_LEARNT, _HELD_OUT, _WORD = 0, 1, 2  # kinds of counts: n-grams to learn from, n-grams only to score, words
_SHARED = 2         # bytes of context up to which every part of the trie holds all nodes
_END = b"\n"        # ends a text and fills the context of its start; no word contains it
_FLUSH = 2_000_000


_KIND_BIT = np.uint64(8 * (ORDER + 1))  # an n-gram's kind stands above its bytes


def _node(order: int) -> np.uint64:
    """The bits of an n-gram that hold its symbol and ``order`` bytes of context."""
    return np.uint64((1 << 8 * (order + 1)) - 1)


def _symbols(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All rows' words in lower case, each row between ends; and each row's first symbol."""
    raw = data.tobytes().lower()
    rows = [b" ".join(raw[a:b].split()) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    lengths = np.fromiter(map(len, rows), np.int64, len(rows)) + ORDER + 1
    joined = b"".join([x for row in rows for x in (_END * ORDER, row, _END)])
    return np.frombuffer(joined, np.uint8), np.concatenate([[0], np.cumsum(lengths)])


def _grams(symbols: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per scored symbol, it and its context as one number; and each row's first position."""
    wide = symbols.astype(np.uint64)
    key = np.zeros(max(0, len(wide) - ORDER), np.uint64)
    for k in range(ORDER + 1):
        key = (key << np.uint64(8)) | wide[k:k + len(key)]
    keep = np.ones(len(key), bool)  # windows that end in the padding between rows are no symbols of a text
    pads = (at[1:-1, None] - ORDER + np.arange(ORDER)).ravel()
    keep[pads] = False
    return key[keep], at - ORDER * np.arange(len(at))


def _word_hashes(symbols: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = bytetext.words(symbols, at, bytetext.NOT_SPACE)
    return bytetext.slice_hashes(symbols, starts, ends), first


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    sums = np.diff(np.append(heads, len(keys))) if counts is None else np.add.reduceat(counts, heads) if len(heads) else counts
    return keys[heads], sums.astype(np.int64)


class _Counter:
    """Adds up keys and gives them out when many are distinct."""

    def __init__(self, flush: int):
        self.parts, self.size, self.flush = [], 0, flush

    def add(self, keys: np.ndarray) -> bool:
        self.parts.append(_counted(keys))
        self.size += len(self.parts[-1][0])
        return self.size > self.flush

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        found = _counted(np.concatenate([k for k, _ in self.parts]), np.concatenate([c for _, c in self.parts]))
        self.parts, self.size = [], 0
        return found


def _batch_counts(batches: Iterator[pa.RecordBatch], flush: int = _FLUSH) -> Iterator[pa.RecordBatch]:
    """Counts (kind, key, n) of (text, learn) rows; a key comes again each time its counter was given out."""
    def batch(kinds, keys, counts):
        return pa.RecordBatch.from_arrays([pa.array(kinds.astype(np.int32)), pa.array(keys.view(np.int64)),
                                           pa.array(counts)], ["kind", "key", "n"])

    def grams(counter) -> pa.RecordBatch:
        keys, counts = counter.take()
        return batch(keys >> _KIND_BIT, keys & _node(ORDER), counts)

    def words(counter) -> pa.RecordBatch:
        keys, counts = counter.take()
        return batch(np.full(len(keys), _WORD), keys, counts)

    gram_counter, word_counter = _Counter(flush), _Counter(flush)
    for arrow in batches:
        learn = pc.fill_null(arrow.column(1), False).to_numpy(zero_copy_only=False)
        for start, end, data, at in bytetext.text_blocks(arrow.column(0)):
            symbols, rows = _symbols(data, at)
            keys, first = _grams(symbols, rows)
            kind = np.where(learn[start:end], _LEARNT, _HELD_OUT).astype(np.uint64) << _KIND_BIT
            if gram_counter.add(keys | np.repeat(kind, np.diff(first))):
                yield grams(gram_counter)
            hashes, first = _word_hashes(symbols, rows)
            if word_counter.add(hashes[np.repeat(learn[start:end], np.diff(first))]):
                yield words(word_counter)
    if gram_counter.parts:
        yield grams(gram_counter)
    if word_counter.parts:
        yield words(word_counter)


def corpus_counts(docs: DataFrame, train: Column, text: str = "text") -> DataFrame:
    """Counts (kind, key, n): n-grams of all texts, and words of those where ``train`` holds."""
    return (bytetext.bounded_batches(docs).select(text, train.cast("boolean").alias("__learn"))
            .mapInArrow(_batch_counts, "kind int, key bigint, n bigint")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


class Table:
    """A read-only hash table from 64-bit keys to float columns, looked up by whole arrays."""

    def __init__(self, keys: np.ndarray, *columns: np.ndarray, dtype=np.float32):
        bits = max(4, int(len(keys) * 2).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.row = np.full(1 << bits, -1, np.int32)
        self.keys, self.columns = keys, [np.append(c, 0).astype(dtype) for c in columns]
        slot, left = self._slot(keys), np.arange(len(keys), dtype=np.int32)
        while len(left):
            free = self.row[slot] < 0
            self.row[slot[free]] = left[free]  # of keys that want one slot, the last gets it
            placed = self.row[slot] == left
            left, slot = left[~placed], (slot[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        slot = self._slot(keys)
        row = self.row[slot]
        wrong = np.flatnonzero((row >= 0) & (self.keys[row] != keys))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & self.mask
            row[wrong] = self.row[slot[wrong]]
            wrong = wrong[(row[wrong] >= 0) & (self.keys[row[wrong]] != keys[wrong])]
        return row


def _log(x: np.ndarray) -> np.ndarray:
    return np.log10(np.maximum(x, 1))


class Trie:
    """Symbol and escape weights of every context, by order."""

    def __init__(self, grams: list[tuple[np.ndarray, np.ndarray]]):
        """``grams[k]``: sorted numbers of k context bytes and a symbol, with their counts."""
        self.symbols, self.contexts = [], []
        above: tuple = ()
        for order, (keys, counts) in enumerate(grams):
            heads = np.flatnonzero(np.diff(keys >> np.uint64(8), prepend=np.uint64(2**63))) if len(keys) else np.zeros(0, np.int64)
            contexts = keys[heads] >> np.uint64(8)
            total = np.add.reduceat(counts, heads) if len(heads) else np.zeros(0)
            distinct = np.diff(np.append(heads, len(keys)))
            # What is left in the next shorter context once this one's symbols are ruled out.
            rest, rest_distinct = np.zeros(len(heads)), 256 - distinct
            if order and len(heads):
                short_keys, short_counts, short_contexts, short_total, short_distinct = above
                same = short_counts[np.searchsorted(short_keys, keys & np.uint64((1 << 8 * order) - 1))]
                parent = np.searchsorted(short_contexts, contexts & np.uint64((1 << 8 * (order - 1)) - 1))
                rest = short_total[parent] - np.add.reduceat(same, heads)
                rest_distinct = short_distinct[parent] - distinct
            weight = np.log10(2 * counts - 1)
            self.symbols.append(Table(keys, weight - np.repeat(_log(2 * total), distinct), weight))
            self.contexts.append(Table(contexts, _log(distinct) - _log(2 * total), _log(2 * rest), _log(rest_distinct)))
            above = keys, counts, contexts, total, distinct

    def score(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each number's last byte after the bytes before it."""
        found = np.zeros(len(grams))
        live = np.arange(len(grams))
        # log weight of all that an escape left over, and of its own escape; nan: no escape yet
        whole, onward = np.full(len(grams), np.nan), np.zeros(len(grams))
        for order in range(len(self.symbols) - 1, -1, -1):
            symbols, contexts = self.symbols[order], self.contexts[order]
            key = grams[live] & np.uint64((1 << 8 * (order + 1)) - 1)
            row = symbols.find(key)
            hit = row >= 0
            fresh = np.isnan(whole)
            found[live[hit]] += np.where(fresh[hit], symbols.columns[0][row[hit]],
                                         symbols.columns[1][row[hit]] - whole[hit])
            live, whole, onward, fresh, key = live[~hit], whole[~hit], onward[~hit], fresh[~hit], key[~hit]
            row = contexts.find(key >> np.uint64(8))
            known = row >= 0
            cost = np.where(fresh, contexts.columns[0][row], onward - whole)
            found[live[known]] += cost[known]
            whole = np.where(known, contexts.columns[1][row], whole)
            onward = np.where(known, contexts.columns[2][row], onward)
        # Never seen at all: each unseen byte is equally likely.
        found[live] -= np.where(np.isnan(whole), np.log10(256), onward)
        return found


def _shorter(keys: np.ndarray, counts: np.ndarray, orders: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """The trie's nodes of each order, from the counts of the longest."""
    nodes = []
    for order in reversed(orders):
        keys, counts = _counted(keys & _node(order), counts)
        nodes.insert(0, (keys, counts))
    return nodes


def _nearest(keys):
    """The nearest bytes of context of n-grams, by which the trie is divided."""
    return (keys >> np.uint64(8)) & _node(_SHARED)


def _whole_parts(batches: Iterator[pa.RecordBatch], least: int = _FLUSH) -> Iterator[pa.Table]:
    """Sorted (kind, key, n) batches, joined into tables that never cut n-grams of the same nearest context."""
    held, size, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        near = _nearest(batch.column(1).to_numpy().view(np.uint64))
        if size >= least and near[-1] != last:
            cut = int(np.argmax(near != last))
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            batch, held, size = batch.slice(cut), [], 0
        held.append(batch)
        size, last = size + batch.num_rows, near[-1]
    if held:
        yield pa.Table.from_batches(held)


def _gram_scores(counts: DataFrame) -> DataFrame:
    """(key, n, score) of every distinct n-gram, with its occurrences in all texts.

    N-grams with the same three nearest bytes of context go to one task.  It
    then has all longer contexts that they need; the nodes with up to two bytes
    of context are few at any size of the corpus and go to every task.  A task
    reads its n-grams in order of these three bytes and holds a few million at
    a time, however many there are.
    """
    grams = counts.where(F.col("kind") != _WORD)
    low = grams.where(F.col("kind") == _LEARNT).groupBy(F.col("key").bitwiseAND(int(_node(_SHARED))).alias("key")).agg(
        F.sum("n").alias("n"))
    shared = counts.sparkSession.sparkContext.broadcast(_shorter(*_collect(low), range(_SHARED + 1)))

    def each(batches):
        for table in _whole_parts(batches):
            kind, keys, n = (table.column(c).to_numpy() for c in ("kind", "key", "n"))
            keys, learnt = keys.view(np.uint64), kind == _LEARNT
            trie = Trie(shared.value + _shorter(keys[learnt], n[learnt], range(_SHARED + 1, ORDER + 1)))
            keys, n = _counted(keys, n)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n), pa.array(trie.score(keys))],
                                             ["key", "n", "score"])

    nearest = F.shiftright("key", 8).bitwiseAND(int(_node(_SHARED)))
    return grams.repartition(nearest).sortWithinPartitions(nearest).select("kind", "key", "n").mapInArrow(each, "key bigint, n bigint, score double")


def _collect(counts: DataFrame, value: str = "n") -> tuple[np.ndarray, np.ndarray]:
    rows = counts.select("key", value).toArrow()
    keys = rows.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows.column(value).to_numpy()[order]


def _look_up(table: Table, keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Per row, the sum of its keys' values, how many the table knows, and the keys that it lacks."""
    row = table.find(keys)
    sums = np.concatenate([[0], np.cumsum(table.columns[0][row], dtype=np.float64)])[first]
    seen = np.concatenate([[0], np.cumsum(row >= 0)])[first]
    return np.diff(sums), np.diff(seen), pa.ListArray.from_arrays(pa.array((first - seen).astype(np.int32)),
                                                                  pa.array(keys[row < 0].view(np.int64)))


def score(docs: DataFrame, train: Column, text: str = "text", max_nodes: int = MAX_NODES,
          max_words: int = MAX_WORDS) -> DataFrame:
    """``docs`` without its text, plus the scores of a model that learns from the rows where ``train`` holds.

    Adds n_tokens (words and the end), n_known, train_tokens, base_score and
    score.  All n-grams and words count, however rare: those that make up
    1 / ``max_nodes`` or 1 / ``max_words`` of the corpus are looked up in the
    worker, all others by a join.  Null text is empty: it scores its end.
    With nothing to learn from, every byte is equally likely.  Repeated rows
    score alike, and input columns of the added names are replaced.
    """
    spark = docs.sparkSession
    folder = config.run_folder(spark, "language-model")
    corpus_counts(docs, train, text).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    words = counts.where(F.col("kind") == _WORD)
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    ends = (F.col("kind") == _LEARNT) & (F.col("key").bitwiseAND(255) == _END[0])
    documents = counts.where(ends).agg(F.sum("n")).first()[0] or 0
    total, distinct = size.n + documents, size.v + (documents > 0)  # every text has one end
    _gram_scores(counts).write.parquet(f"{folder}/grams")
    grams = spark.read.parquet(f"{folder}/grams")
    # At most max_nodes n-grams and max_words words reach these counts, and their share is alike at any size.
    gram_least = -(-(grams.agg(F.sum("n")).first()[0] or 0) // max_nodes)
    word_least = -(-total // max_words)
    frequent, frequent_counts = _collect(words.where(F.col("n") >= word_least))
    shared = spark.sparkContext.broadcast((Table(*_collect(grams.where(F.col("n") >= gram_least), "score")),
                                           Table(frequent, np.log10(frequent_counts + 1.0), dtype=np.float64)))

    def run(batch):
        known_grams, known_words = shared.value
        n, known, base, scores, rare_words, rare_grams = [], [], [], [], [], []
        for _, _, data, at in bytetext.text_blocks(batch.column(text)):
            symbols, rows = _symbols(data, at)
            keys, first = _grams(symbols, rows)
            sums, _, rare = _look_up(known_grams, keys, first)
            scores.append(sums)
            rare_grams.append(rare)
            hashes, first = _word_hashes(symbols, rows)
            sums, seen, rare = _look_up(known_words, hashes, first)
            n.append(np.diff(first) + 1)
            known.append(seen)
            base.append(sums)
            rare_words.append(rare)
        none, no_keys = [np.zeros(0)], [pa.array([], pa.list_(pa.int64()))]
        return {"n_tokens": pa.array(np.concatenate(n or none).astype(np.int64)),
                "n_known": pa.array(np.concatenate(known or none).astype(np.int64)),
                "base_score": pa.array(np.concatenate(base or none)),
                "score": pa.array(np.concatenate(scores or none)),
                "__rare_words": pa.concat_arrays(rare_words or no_keys),
                "__rare_grams": pa.concat_arrays(rare_grams or no_keys)}

    outputs = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    columns = [c for c in docs.columns if c not in (text, *outputs)]
    (bytetext.map_text(docs.select(*columns, text), "n_tokens bigint, n_known bigint, base_score double, "
                       "score double, __rare_words array<bigint>, __rare_grams array<bigint>", run)
     .drop(text).withColumn("__row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored"))
    scored = spark.read.parquet(f"{folder}/scored")
    zero = F.lit(0)
    rare_words = (scored.select("__row", F.explode("__rare_words").alias("key"))
                  .join(words.where(F.col("n") < word_least).select("key", "n"), "key")
                  .groupBy("__row").agg(F.count("*").alias("__known"), F.sum(F.log10(F.col("n") + 1)).alias("__base")))
    rare_grams = (scored.select("__row", F.explode("__rare_grams").alias("key"))
                  .join(grams.where(F.col("n") < gram_least).select("key", F.col("score").alias("__score")), "key")
                  .groupBy("__row").agg(F.sum("__score").alias("__score")))
    end = float(np.log10(documents + 1))
    smooth = float(np.log10(total + distinct + 1))
    return scored.join(rare_words, "__row", "left").join(rare_grams, "__row", "left").select(
        *columns, "n_tokens",
        (F.col("n_known") + F.coalesce("__known", zero) + int(documents > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("__base", zero) + end - F.col("n_tokens") * smooth).alias("base_score"),
        (F.col("score") + F.coalesce("__score", zero)).alias("score"))
