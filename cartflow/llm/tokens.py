"""Token ids of whole documents, with each distinct word encoded once per process.

A byte-level BPE first cuts text into words and then encodes each word by
itself.  The cut is done here with numpy on whole blocks of text, the
tokenizer sees only words that are new to the process, and the ids of a block
are gathered from that cache.  The result equals encoding each document whole.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cartflow.llm import bytetext

_OTHER, _LETTER, _NUMBER, _SPACE, _NEW = range(5)
_WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_CACHE_WORDS = 500_000
_encoders: dict[int, "WordEncoder"] = {}


def _character_kinds() -> np.ndarray:
    """The kind of every code point; characters younger than Unicode 3.2 are _NEW.

    Tokenizers are built with different Unicode versions, so text with young
    characters is left to the tokenizer as a whole.
    """
    old = unicodedata.ucd_3_2_0.category
    kinds = np.full(0x110000, _NEW, np.uint8)
    for c in range(0x30000):
        kind = old(chr(c))
        if kind != "Cn":
            kinds[c] = {"L": _LETTER, "N": _NUMBER}.get(kind[0], _OTHER)
    kinds[_WHITE_SPACE] = _SPACE
    return kinds


class WordEncoder:
    """Encodes blocks of text with a GPT-2 style byte-level BPE tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kinds = _character_kinds()
        self.forget()

    def forget(self) -> None:
        self.words = np.zeros(0, np.uint64)  # sorted hashes
        self.place = np.zeros(0, np.int64)   # where each word's ids start in self.ids
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def word_starts(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Byte positions where the tokenizer's word pattern starts a new word."""
        lead = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
        code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        kind, n = self.kinds[code], len(code)
        row = np.searchsorted(lead, at)
        begins = np.zeros(n + 4, bool)
        begins[row] = True
        start = np.zeros(n + 4, bool)
        start[:n] = begins[:n]
        start[1:n] |= kind[1:] != kind[:-1]
        # White space before a word: its last character stands alone, and a blank joins the word.
        after = np.flatnonzero(start[1:n] & ~begins[1:n] & (kind[:-1] == _SPACE)) + 1
        start[after - 1] = True
        start[after] = code[after - 1] != 0x20
        # English contractions after an apostrophe that starts a word.
        quote = np.flatnonzero(start[:n] & (code == 0x27))
        padded = np.concatenate([code, np.zeros(2, np.uint32)])
        one, two = padded[quote + 1], padded[quote + 2]
        inside = ~begins[quote + 1]
        short = inside & np.isin(one, [ord(c) for c in "stmd"])
        long = inside & ~begins[quote + 2] & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
                                             | (one == ord("l")) & (two == ord("l")))
        start[quote[short | long] + 1] = False
        start[quote[short] + 2] = True
        start[quote[long] + 3] = True
        whole = [int(np.searchsorted(row, c, "right")) - 1 for c in np.flatnonzero(kind == _NEW)]
        text = data.tobytes()
        for mark in self.special:
            found = text.find(mark)
            while found >= 0:
                whole.append(int(np.searchsorted(at, found, "right")) - 1)
                found = text.find(mark, found + 1)
        for r in set(whole):
            start[row[r] + 1:row[r + 1]] = False
        return lead[np.flatnonzero(start[:n])]

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in order, and each row's first position among them (plus the end)."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        starts = self.word_starts(data, at)
        ends = np.append(starts[1:], len(data))
        hashes, sample, word = np.unique(bytetext.slice_hashes(data, starts, ends),
                                         return_index=True, return_inverse=True)
        if len(self.words) > _CACHE_WORDS:
            self.forget()
        where = np.searchsorted(self.words, hashes)
        new = np.ones(len(hashes), bool)
        inside = where < len(self.words)
        new[inside] = self.words[where[inside]] != hashes[inside]
        if new.any():
            raw = data.tobytes()
            texts = [raw[a:b].decode("utf-8") for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            count = np.fromiter(map(len, ids), np.int64, len(ids))
            self.place = np.insert(self.place, where[new], len(self.ids) + np.cumsum(count) - count)
            self.count = np.insert(self.count, where[new], count)
            self.words = np.insert(self.words, where[new], hashes[new])
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32, int(count.sum()))])
            where = np.searchsorted(self.words, hashes)
        known = where[word]
        count = self.count[known]
        ends_at = np.cumsum(count)
        ids = self.ids[np.repeat(self.place[known] - (ends_at - count), count) + np.arange(ends_at[-1])]
        return ids, np.concatenate([[0], ends_at])[np.searchsorted(starts, at)]


def _encoder(definition: str) -> WordEncoder:
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def pieces(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
           end_id: int = 2, length: int = 1024) -> DataFrame:
    """The documents' token ids in pieces of at most ``length``: (key, piece, start, length, ids).

    Every document ends with ``end_id``.  One of more than ``length`` ids is
    cut so that only its first piece is shorter.  ``ids`` holds little-endian
    unsigned 32-bit integers.  Null text counts as empty: one piece with the
    end alone.  Repeated rows give repeated pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def each(batches):
        encoder = _encoder(shared.value)
        for batch in batches:
            for first, end, data, at in bytetext.text_blocks(batch.column(1)):
                ids, begin = encoder.encode(data, at)
                ids = np.insert(ids, begin[1:], end_id).astype("<u4")
                total = np.diff(begin) + 1
                count = -(-total // length)
                row = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                head = total - (count - 1) * length
                start = np.where(piece == 0, 0, head[row] + (piece - 1) * length)
                size = np.where(piece == 0, head[row], length)
                offsets = np.concatenate([[0], np.cumsum(size) * 4]).astype(np.int32)
                column = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first).take(pa.array(row)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(size), column], names=[key, "piece", "start", "length", "ids"])
        del encoder
        _encoders.clear()
        bytetext.give_back()

    kind = docs.schema[key].dataType.simpleString()
    return bytetext.bounded_batches(docs).select(key, text).mapInArrow(
        each, f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary")
