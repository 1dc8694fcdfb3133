"""Benchmark text found in training documents with suffix arrays.

Each shard of documents gets a suffix array over its words: all word
positions, sorted by the words that follow.  Every suffix of every benchmark
item is looked up by binary search, and overlapping finds are joined into the
longest verbatim matches with their places in the document and the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm import bytetext

WINDOW = 10
MATCHES = "array<struct<item_id:string,doc_word:bigint,item_word:bigint,n_words:bigint>>"
_MATCH_TYPE = pa.list_(pa.struct([("item_id", pa.string()), ("doc_word", pa.int64()),
                                  ("item_word", pa.int64()), ("n_words", pa.int64())]))
_CODES = 4  # 16-bit word codes in one 64-bit sort key


def _word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word and each row's first word number."""
    lower = bytetext.LOWER[data]
    starts, ends, first = bytetext.words(lower, at, bytetext.ALPHANUMERIC)
    return bytetext.slice_hashes(lower, starts, ends), first


def _keys(hashes: np.ndarray, first: np.ndarray, depth: int) -> list[np.ndarray]:
    """Sort keys of every suffix: its next words as 16-bit codes, zeros beyond its row."""
    codes = np.maximum(hashes >> np.uint64(48), np.uint64(1))
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(codes))  # words to the row's end
    padded = np.concatenate([codes, np.zeros(depth, np.uint64)])
    keys = []
    for k in range(0, depth, _CODES):
        key = np.zeros(len(codes), np.uint64)
        for c in range(k, k + _CODES):
            key = (key << np.uint64(16)) | np.where(left > c, padded[c:c + len(codes)], np.uint64(0))
        keys.append(key)
    return keys


class SuffixArray:
    """The word suffixes of a shard of rows, sorted by their first ``depth`` words."""

    def __init__(self, data: np.ndarray, at: np.ndarray, depth: int):
        self.hashes, self.first = _word_hashes(data, at)
        keys = _keys(self.hashes, self.first, depth)
        self.order = np.argsort(keys[0])
        for k in range(1, len(keys)):  # sort on only where the words so far are equal
            sorted_keys = [x[self.order] for x in keys[:k]]
            new = np.ones(len(self.order) + 1, bool)
            if len(self.order):
                new[1:-1] = np.any([x[1:] != x[:-1] for x in sorted_keys], axis=0)
            tied = np.flatnonzero(~(new[:-1] & new[1:]))
            group = np.cumsum(new[:-1])[tied]
            self.order[tied] = self.order[tied][np.lexsort((keys[k][self.order[tied]], group))]
        self.keys = [x[self.order] for x in keys]

    def find(self, low: list[np.ndarray], high: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Per query, the range of the array between two keys, by binary search."""
        a = np.searchsorted(self.keys[0], low[0], "left")
        b = np.searchsorted(self.keys[0], high[0], "right")
        for q in np.flatnonzero(b > a):
            for k in range(1, len(self.keys)):
                part = self.keys[k][a[q]:b[q]]
                if low[k - 1][q] != high[k - 1][q]:
                    break  # the query ended in the key before
                a[q], b[q] = (a[q] + np.searchsorted(part, low[k][q], "left"),
                              a[q] + np.searchsorted(part, high[k][q], "right"))
        return a, b


class Suffixes:
    """Every suffix of a block of benchmark items, ready to be looked up."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        data, at = bytetext.text_bytes(pa.array(texts, pa.string()))
        self.ids, self.window = ids, window
        self.hashes, first = _word_hashes(data, at)
        self.depth = -(-window // _CODES) * _CODES
        length = np.repeat(np.diff(first), np.diff(first))
        item = np.repeat(np.arange(len(ids)), np.diff(first))
        place = np.arange(len(item)) - first[item]
        # A suffix is looked up by its first window; a shorter item as a whole.
        self.size = np.minimum(length, window)
        start = np.flatnonzero(place + self.size <= length)
        self.start, self.item, self.place, self.size = start, item[start], place[start], self.size[start]
        full = _keys(self.hashes, first, self.depth)
        self.low, self.high = [], []
        for k, key in enumerate(full):
            known = np.clip(self.size - k * _CODES, 0, _CODES).astype(np.uint64)
            rest = np.array([2**64 - 1, 2**48 - 1, 2**32 - 1, 2**16 - 1, 0], np.uint64)[known]
            self.low.append(key[start] & ~rest)
            self.high.append(key[start] | rest)

    def matches(self, array: SuffixArray) -> tuple[np.ndarray, ...]:
        """Longest matches: shard word, item number, item word, words."""
        a, b = array.find(self.low, self.high)
        count = b - a
        query = np.repeat(np.arange(len(a)), count)
        at = array.order[np.repeat(a, count) + np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)]
        same = np.ones(len(at), bool)
        for k in range(self.window):  # codes can collide: compare the full hashes
            live = np.flatnonzero(same & (self.size[query] > k))
            same[live] = (array.hashes[np.minimum(at[live] + k, len(array.hashes) - 1)]
                          == self.hashes[self.start[query[live]] + k])
        at, query = at[same], query[same]
        item, place, size = self.item[query], self.place[query], self.size[query]
        order = np.lexsort((at, at - place, item))
        at, item, place, size = at[order], item[order], place[order], size[order]
        row = np.searchsorted(array.first, at, "right")
        new = np.ones(len(at), bool)
        new[1:] = ((np.diff(item) != 0) | (np.diff(at - place) != 0) | (np.diff(at) != 1) | (np.diff(row) != 0))
        heads = np.flatnonzero(new)
        runs = np.diff(np.append(heads, len(at)))
        return at[heads], item[heads], place[heads], size[heads] + runs - 1


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, window: int, block_chars: int) -> Iterator[Suffixes]:
    """The items in blocks of bounded size; the driver holds one block at a time."""
    ids, texts, size, some = [], [], 0, False
    for row in benchmark.where(F.col(text).isNotNull()).select(F.col(item).cast("string"), text).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= block_chars:
            yield Suffixes(ids, texts, window)
            ids, texts, size = [], [], 0
            some = True
    if ids or not some:
        yield Suffixes(ids, texts, window)


def find_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                 item_text: str = "text", window: int = WINDOW, block_chars: int = 16_000_000) -> DataFrame:
    """``docs`` plus n_words and matches, the longest verbatim matches with benchmark items.

    Words are runs of letters and digits (and all non-ASCII characters),
    compared without ASCII case.  A match has at least ``window`` words, or
    is a whole item of fewer.  Null and empty texts have no words and match
    nothing, as do items without words; equal items each match; input columns
    of the two added names are replaced.
    """
    sc = docs.sparkSession.sparkContext
    docs = docs.withColumn("matches", F.array().cast(MATCHES))
    for block in benchmark_blocks(benchmark, item, item_text, window, block_chars):
        docs = bytetext.map_text(docs, f"n_words bigint, matches {MATCHES}", _search(sc.broadcast(block), text, window))
    return docs


def _search(shared, text: str, window: int):
    def run(batch):
        column, sizes, found = batch.column(text), [], []
        for first, end, data, at in bytetext.text_blocks(column):
            array = SuffixArray(data, at, -(-window // _CODES) * _CODES)
            sizes.append(np.diff(array.first))
            word, item, place, n = shared.value.matches(array)
            row = np.searchsorted(array.first, word, "right") - 1
            found += zip((row + first).tolist(), item.tolist(), (word - array.first[row]).tolist(),
                         place.tolist(), n.tolist())
        lists = batch.column("matches").to_pylist()
        for row, item, word, place, n in found:
            lists[row].append({"item_id": shared.value.ids[item], "doc_word": word, "item_word": place, "n_words": n})
        return {"n_words": pa.array(np.concatenate(sizes or [np.zeros(0, np.int64)])),
                "matches": pa.array(lists, _MATCH_TYPE)}
    return run


def hit_words(matches: F.Column) -> F.Column:
    """The number of document words inside any match."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))

    def add(state, m):
        end = m["doc_word"] + m["n_words"]
        return F.struct(F.greatest(state["end"], end).alias("end"),
                        (state["n"] + F.greatest(F.lit(0), end - F.greatest(state["end"], m["doc_word"]))).alias("n"))

    by_place = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_word"].alias("doc_word"),
                                                                   m["n_words"].alias("n_words"))))
    return F.aggregate(by_place, start, add, lambda s: s["n"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold benchmark text."""
    kept = find_matches(docs, benchmark, **options).where(F.size("matches") == 0)
    return kept.select(*docs.columns)
