"""Packing documents into training sequences of a fixed length.

Documents are dealt at random to tasks, and each task packs them in groups of
bounded size.  Full-length parts of long documents become sequences of their own.
The rest is packed first-fit decreasing: the pieces of a group go, longest first,
to the first sequence with room, which a tournament tree over the free room of the
sequences finds in logarithmic time.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read
from strata.llm.workers import Cutter, Shipped, WordTable, looked_up, plain_slices, prepare, tokenizer_file

SEQUENCE_TOKENS = 4096
#: Id that ends every document.
END_ID = 2
#: Tokens of documents that are packed together.
GROUP_TOKENS = 1_000_000


class RoomTree:
    """Free room of ``n`` bins in a tournament tree: each node holds the most room below it."""

    def __init__(self, n: int, room: int):
        self._leaves = 1 << max(0, n - 1).bit_length()
        self._most = [room] * (2 * self._leaves)

    def take(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room; its number and the room it had."""
        most, i = self._most, 1
        while i < self._leaves:
            i *= 2
            if most[i] < size:
                i += 1
        had = most[i]
        most[i] = had - size
        at = i // 2
        while at:
            most[at] = max(most[2 * at], most[2 * at + 1])
            at //= 2
        return i - self._leaves, had


def first_fit_decreasing(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Numbers of the pieces in each bin; no piece is longer than ``room``."""
    tree, bins = RoomTree(len(lengths), room), []
    for k in np.argsort(-lengths, kind="stable").tolist():
        at, _ = tree.take(int(lengths[k]))
        if at == len(bins):
            bins.append([])
        bins[at].append(k)
    return bins


class _Tokenizer:
    """Ids of words as little-endian bytes, each distinct word encoded once."""

    def __init__(self, data: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(data)
        self._model = self._tokenizer.model
        control = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        if any(not c.startswith("<") for c in control):
            raise ValueError('control strings of the vocabulary must begin with "<"')
        # An apostrophe may join the letters after it, and control strings stay whole.
        signs = "".join(c for c in string.punctuation if c not in "'<" and not any(c in x for x in control))
        self.cutter = Cutter(signs, "\t\n\v\f\r")
        # Words of one kind go to the model as it spells their characters, without the steps before it.
        self._plain = re.compile(rf"[A-Za-zÀ-ÖØ-öø-ÿ]+|[{re.escape(signs)}]+").fullmatch
        self._spelling = {c: self._spelled(chr(c)) for c in range(256) if self._plain(chr(c))}
        self.table = WordTable(self._encode)

    def _spelled(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _encode(self, words: list[bytes]) -> list[bytes]:
        texts = [w.strip().decode("utf-8", "replace") for w in words]
        plain = list(filter(self._plain, texts))
        spelled = "\n".join(plain).translate(self._spelling).split("\n") if plain else []
        others = [text for text in texts if not self._plain(text)]
        ids = [[t.id for t in tokens] for tokens in map(self._model.tokenize, spelled)]
        ids += [e.ids for e in self._tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        joined = array("I", chain.from_iterable(ids)).tobytes()
        stops = [0, *accumulate(4 * len(i) for i in ids)]
        found = {text: joined[low:high] for text, low, high in zip(plain + others, stops, stops[1:])}
        return [found[text] for text in texts]


def _packed(documents: list[tuple], room: int, first_id: int, last: bool) -> tuple[list[tuple], list[tuple], int]:
    """Rows of a group's sequences, what is left for the next group, and the next sequence id.

    ``documents``: (id, ids as bytes, where they start in the document, tokens of the document).
    """
    rows, rest, n = [], [], first_id
    for doc, ids, start, total in documents:
        whole = len(ids) // 4 // room * room
        for at in range(0, whole, room):
            rows.append((doc, start + at, room, ids[4 * at:4 * (at + room)], total, n, 0))
            n += 1
        if 4 * whole < len(ids):
            rest.append((doc, ids[4 * whole:], start + whole, total))
    bins = first_fit_decreasing(np.array([len(r[1]) // 4 for r in rest], dtype=np.int64), room)
    left = []
    if bins and not last:
        left = [rest[k] for k in bins.pop()]  # the least filled sequence waits for more
    for k, members in enumerate(bins):
        offset = 0
        end_part = last and k == len(bins) - 1
        used = sum(len(rest[m][1]) // 4 for m in members)
        size = 1 << (used.bit_length() - 1) if end_part else room
        for m in members:
            doc, ids, start, total = rest[m]
            while ids:
                part = ids[:4 * (size - offset)]
                rows.append((doc, start, len(part) // 4, part, total, n, offset))
                start, ids, offset = start + len(part) // 4, ids[len(part):], offset + len(part) // 4
                used -= len(part) // 4
                if offset == size and used:
                    n, offset = n + 1, 0
                    size = 1 << (used.bit_length() - 1)
        n += 1
    return rows, left, n


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
         length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The documents' tokens in sequences of at most ``length``, one row per piece.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece; ``length``;
    ``ids``, little-endian unsigned 32-bit; ``doc_tokens``; ``sequence_id``; ``offset`` in the
    sequence.  Sequences are full or nearly so, but for the last of each task, which is cut
    into sequences whose lengths are powers of two, so that it needs no padding.

    Null and empty texts are just ``end_id``.  Repeated rows are separate documents.
    """
    spark = docs.sparkSession
    prepare(spark)
    shipped = Shipped(spark, tokenizer_file("word_bpe_49k.json", tokenizer), _Tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    arrow = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                       ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def batches_of(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(rows), 64):  # a row holds up to a whole sequence
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows[at:at + 64], strict=True), arrow, strict=True)],
                schema=arrow)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shipped.get()
        n = TaskContext.get().partitionId() << 36
        group, tokens = [], 0
        for batch in batches:
            names = batch.column(0).to_pylist()
            coded = [[] for _ in names]
            slices = ((row, part) for row, text in enumerate(batch.column(1).to_pylist()) for part in plain_slices(text))
            for row, ids in looked_up(slices, tokenizer.cutter, tokenizer.table):
                coded[row].append(ids)
            for name, parts in zip(names, coded, strict=True):
                ids = b"".join([*parts, end])
                group.append((name, ids, 0, len(ids) // 4))
                tokens += len(ids) // 4
            if tokens >= GROUP_TOKENS:
                rows, group, n = _packed(group, length, n, last=False)
                tokens = sum(len(g[1]) // 4 for g in group)
                yield from batches_of(rows)
        rows, _, _ = _packed(group, length, n, last=True)
        yield from batches_of(rows)

    # Dealt round-robin, so repeated rows spread; the order within a task is fixed by
    # content, so a task that runs again packs alike.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mixed = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
             .repartition(parts).withColumn("_at", F.xxhash64("text", "doc_id")).sortWithinPartitions("_at").drop("_at"))
    return mixed.mapInArrow(fill, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece."""
    return packed_pieces(read(spark, tables_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """:func:`pack` with the CRC-32 of each piece's ids in their place."""
    return pack(docs).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                             "sequence_id", "offset")
