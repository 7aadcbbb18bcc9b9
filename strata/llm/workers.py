"""What Python stages share: bounded batches, shipped vocabulary files, word memory.

Texts repeat their words, so tokenizers and scorers work once per distinct word
and look the result up afterwards.  Every structure here has a fixed bound, so a
task's memory does not depend on the length of a text or the size of its input.
"""

from __future__ import annotations

import ctypes
import hashlib
import os
import re
import string
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from strata.session import ship_package

#: Distinct words a task remembers before it starts afresh.
REMEMBERED_WORDS = 120_000
#: Distinct words in the columns of a table, which take a fifth of the memory of a dictionary's entries.
TABLE_WORDS = 500_000
#: Bytes of those words and their values, as some words are very long.
REMEMBERED_BYTES = 64 << 20
#: Words that a task works on together when it learns new ones.
LEARNT_WORDS = 10_000
#: Characters of a text that are split into words at a time.
SLICE_CHARS = 1 << 20
#: Rows and bytes handed to a Python worker at a time; a single row may be larger.
BATCH_ROWS, BATCH_BYTES = 500, 2 << 20

_BUILT: dict = {}


def prepare(spark: SparkSession) -> None:
    """Limit the session's Arrow batches, as one row can hold a very long text.

    Shuffle files go once their result is written, so a job of many steps needs the disk of one.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def tokenizer_file(name: str, path: str | None = None) -> str:
    """``path`` if given, else the file ``name`` in the folder ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class Shipped:
    """A vocabulary file, read once on the driver, and what workers build from it.

    The bytes travel as a broadcast (vocabulary files are a few MB whatever the
    input), and each worker process builds its object once and keeps it.
    """

    def __init__(self, spark: SparkSession, path: str, build: Callable[[bytes], object]):
        with open(path, "rb") as f:
            data = f.read()
        self._key = (build.__module__, build.__qualname__, hashlib.sha256(data).hexdigest())
        self._data = spark.sparkContext.broadcast(data)
        self._build = build

    def get(self):
        if self._key not in _BUILT:
            forget()  # a worker that goes on to another job keeps only what it needs
            _BUILT[self._key] = self._build(self._data.value)
        return _BUILT[self._key]


def kept(key: tuple, build: Callable[[], object]) -> object:
    """What ``build`` makes, which the worker keeps under ``key`` for its later tasks."""
    if key not in _BUILT:
        _BUILT[key] = build()
    return _BUILT[key]


def forget() -> None:
    """Free what the worker built for an earlier job, and return the memory to the system."""
    _BUILT.clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        ctypes.CDLL(None).malloc_trim(0)


class WordMemory(dict):
    """``word -> value``, filled many words at a time and held to a bound.

    When it is half full, its words are put aside.  Those that come up again are taken back, and
    the others are forgotten the next time, so frequent words are worked out only once.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = REMEMBERED_WORDS):
        super().__init__()
        self._compute, self._half, self._aside = compute, limit // 2, {}

    def learn(self, words: Iterable) -> None:
        """Have a value for each of ``words``, of which there are at most a slice."""
        words = set(words)
        new = {w for w in words if w not in self}  # set.difference would go through all of a dict subclass
        if new and len(self) + len(new) > self._half:
            self._aside = dict(self)
            self.clear()
            new = words
        aside = self._aside
        self.update({w: aside[w] for w in new if w in aside})
        new = sorted(w for w in new if w not in self)
        for at in range(0, len(new), LEARNT_WORDS):
            part = new[at:at + LEARNT_WORDS]
            self.update(zip(part, self._compute(part), strict=True))


_BYTES_END = re.compile(rb"[\x20\x09-\x0d]")


def plain_slices(text: str | None) -> Iterator[bytes]:
    """A text in UTF-8, a slice of whole words at a time."""
    return _slices((text or "").encode("utf-8", "surrogatepass"), _BYTES_END)


def plain_words(text: str | None) -> Iterator[list[bytes]]:
    """A text's words between ASCII white space, with a-z for A-Z and all other letters as they are."""
    for part in plain_slices(text):
        yield part.lower().split()


def _slices(text, end: re.Pattern) -> Iterator:
    """``text`` in parts of about ``SLICE_CHARS`` that begin where ``end`` matches."""
    at = 0
    while len(text) - at > SLICE_CHARS and (m := end.search(text, at + SLICE_CHARS)):
        yield text[at:m.start()]
        at = m.start()
    yield text[at:]


#: Latin letters and ASCII punctuation, as character classes.
LETTERS, PUNCTUATION = "A-Za-zÀ-ÖØ-öø-ɏ", r"!-/:-@\[-`{-~"
# A run of letters that punctuation or white space follows, or the reverse; anything else up to
# white space; line ends; spaces.
_MARKED = re.compile(
    rf" *(?:[{LETTERS}]++(?![^ \n{PUNCTUATION}])|[{PUNCTUATION}]++(?![^ \n{LETTERS}]))| *[^ \n]+|\n| +")
_MARKED_END = re.compile(r"(?<! ) ")


def _marked(text: str | None) -> Iterator[str]:
    """A text as SentencePiece reads it: with one space in front, and spaces for the mark that stands for them."""
    if text:
        yield from _slices(" " + text.replace("▁", " "), _MARKED_END)


def marked_slices(text: str | None) -> Iterator[bytes]:
    """A text as SentencePiece reads it in UTF-8, a slice of whole words at a time."""
    for part in _marked(text):
        yield part.encode("utf-8", "replace")


def marked_words(text: str | None) -> Iterator[list[str]]:
    """The parts of a text that SentencePiece pieces never cross, a slice at a time.

    A word keeps the spaces before it, which mark its start; the text gets one
    space in front, and an empty text has no parts.  Letters part from punctuation, as no
    piece holds both.
    """
    for part in _marked(text):
        yield _MARKED.findall(part)


def gathered(slices: Iterable[tuple[int, list | bytes]], size: int = SLICE_CHARS // 16) -> Iterator[list[tuple]]:
    """Numbered word lists or texts in groups of ``size`` or more, so that words are learnt in bulk."""
    group, n = [], 0
    for row, words in slices:
        group.append((row, words))
        n += len(words)
        if n >= size:
            yield group
            group, n = [], 0
    if group:
        yield group


def word_groups(texts: Iterable[str | None], split: Callable[[str | None], Iterator[list]],
                memory: WordMemory) -> Iterator[tuple[int, list]]:
    """``(row, words)`` for each slice of each text, once ``memory`` has the words."""
    for group in gathered((i, words) for i, text in enumerate(texts) for words in split(text)):
        memory.learn(chain.from_iterable(words for _, words in group))
        yield from group


# Kinds of bytes.  A text is cut before spaces, on both sides of a break, and between a letter and a sign.
_OTHER, _LETTER, _SIGN, _SPACE, _BREAK = range(5)
_CUT = np.zeros((5, 5), dtype=bool)
_CUT[:_SPACE, _SPACE] = _CUT[_BREAK] = _CUT[:, _BREAK] = _CUT[_LETTER, _SIGN] = _CUT[_SIGN, _LETTER] = True


class Cutter:
    """Cuts UTF-8 texts into words that keep the spaces before them.

    ``signs`` are the ASCII characters that part from Latin letters, ``breaks`` those that
    are words of their own.  Whatever else a text holds stays with what is beside it.
    """

    def __init__(self, signs: str, breaks: str):
        kinds = bytearray(256)
        for kind, characters in ((_LETTER, string.ascii_letters), (_SIGN, signs), (_SPACE, " "), (_BREAK, breaks)):
            for byte in characters.encode("ascii"):
                kinds[byte] = kind
        self._kinds = bytes(kinds)

    def starts(self, text: bytes) -> np.ndarray:
        """Whether a word starts at each byte of ``text``."""
        kinds = np.frombuffer(bytearray(text.translate(self._kinds)), dtype=np.uint8)
        codes = np.frombuffer(text, dtype=np.uint8)
        lead = np.flatnonzero(codes[:-1] == 0xC3)  # of the letters from \u00c0 to \u00ff, and of two signs among them
        lead = lead[(codes[lead + 1] != 0x97) & (codes[lead + 1] != 0xB7)]
        kinds[lead] = kinds[lead + 1] = _LETTER
        starts = np.ones(len(text), dtype=bool)
        starts[1:] = _CUT.ravel()[kinds[:-1] * np.uint8(5) + kinds[1:]]
        return starts


class WordTable:
    """Words and the bytes worked out for each, in two columns that are held to a bound.

    When there are too many, the half that came up in most slices stays, the newest first among equals.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[bytes]], limit: int = TABLE_WORDS):
        self._compute, self._limit = compute, limit
        self._words = self._values = pa.array([], pa.binary())
        self._uses = np.zeros(0)

    def __len__(self) -> int:
        return len(self._words)

    def values_of(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """The values of distinct ``words``, of which there are at most a slice."""
        places = pc.index_in(words, value_set=self._words)
        unknown = np.flatnonzero(places.is_null().to_numpy(zero_copy_only=False))
        places = places.fill_null(0).to_numpy().copy()
        if len(unknown):
            new = words.take(pa.array(unknown))
            order = pc.array_sort_indices(new)
            new = new.take(order)
            places[unknown[order.to_numpy()]] = len(self) + np.arange(len(new))
            parts = [new[at:at + LEARNT_WORDS] for at in range(0, len(new), LEARNT_WORDS)]
            values = [pa.array(self._compute(p.to_numpy(zero_copy_only=False).tolist()), pa.binary()) for p in parts]
            self._words = pa.concat_arrays([self._words, new])
            self._values = pa.concat_arrays([self._values, *values])
            self._uses = np.append(self._uses, np.zeros(len(new)))
        self._uses[places] += 1
        found = self._values.take(pa.array(places))
        if len(self) > self._limit or self._words.nbytes + self._values.nbytes > REMEMBERED_BYTES:
            stay = np.argsort(self._uses, kind="stable")[-(min(len(self), self._limit) // 2):]
            stay.sort()
            self._words, self._values = self._words.take(pa.array(stay)), self._values.take(pa.array(stay))
            self._uses = self._uses[stay] / 2
        return found


def looked_up(slices: Iterable[tuple[int, bytes]], cutter: Cutter, table: WordTable) -> Iterator[tuple[int, memoryview]]:
    """``(row, values)`` for each numbered slice: the bytes ``table`` has for its words, one after another.

    Each distinct word of about a slice is looked up once, however often it occurs.
    """
    for group in gathered(slices, SLICE_CHARS):
        text = b"".join(part for _, part in group)
        edges = np.cumsum([0, *(len(part) for _, part in group)])
        starts = np.append(cutter.starts(text), True)
        starts[edges] = True
        places = np.flatnonzero(starts).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(text)])
        words = words.dictionary_encode()
        values = table.values_of(words.dictionary).take(words.indices)
        _, stops, found = values.buffers()
        stops = np.frombuffer(stops, np.int32)[np.searchsorted(places, edges)].tolist() if len(values) else [0] * len(edges)
        found = memoryview(found or b"")
        for (row, _), low, high in zip(group, stops, stops[1:]):
            yield row, found[low:high]
