"""SentencePiece encoding with shared-prefix Viterbi, and exact decoding.

For a byte-pair vocabulary, the encoding of a word is the one path through its
lattice on which no two neighbouring pieces would have merged otherwise.  The
forward pass keeps, for every prefix, the piece that ends that path.  The distinct
marked words of a batch are sorted, which is a depth-first walk of their trie: a
word takes over the forward values of the prefix it shares with the word before and
works out only the rest.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.pieces import MARK, Lattice, PieceVocabulary
from strata.llm.tables import read
from strata.llm.token_counts import merge
from strata.llm.workers import Cutter, Shipped, WordMemory, WordTable, looked_up, marked_slices, prepare, tokenizer_file


#: Pairs of pieces a worker remembers before it starts afresh.
REMEMBERED_PAIRS = 1_000_000


class Segmenter:
    """Encodes marked words as the merges of a vocabulary file do."""

    def __init__(self, model: bytes):
        self.vocabulary = v = PieceVocabulary(model)
        self._stable: dict[int, bool] = {}
        self.memory = WordMemory(self.encode)
        self.cutter = Cutter(string.punctuation, "\n")
        self.table = WordTable(lambda words: self.encode([w.decode("utf-8", "replace") for w in words]))
        spelling = [p.replace(MARK, " ").encode() if p in v.ids else b"" for p in v.pieces]
        for byte, i in v.byte_ids.items():
            spelling[i] = bytes([byte])
        self.spelling = pa.array(spelling, pa.binary())

    def _stays(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces ends in just these two."""
        v = self.vocabulary
        if left < 0:
            before = chr(~left)
        else:
            before = v.pieces[left] if left < len(v.pieces) else ""
        text = before + v.pieces[right]
        end, _ = merge(text, v.scores)
        cut = len(before)
        return end[cut] == len(text) and (not cut or end[0] == cut)

    def encode(self, words: list[str]) -> list[bytes]:
        """Piece ids of each of the sorted ``words``, as 32-bit numbers."""
        v, stable = self.vocabulary, self._stable
        n = len(v.pieces)
        lattice = Lattice([w.replace(" ", MARK) for w in words], v, n)
        # For each prefix: the piece that ends its encoding, and the prefix before that piece.  At first that is its
        # last character; one in no piece stands as the complement of its code.  Nothing ends the empty prefix.
        single = lattice.edges[1:] - 1
        alone = lattice.pieces[single]
        tail = [n, *np.where(alone == n, ~lattice.codes[1:], alone).tolist()]
        back = [0, *lattice.sources[single].tolist()]
        longer = np.ones(len(lattice.nodes), dtype=bool)
        longer[single] = False
        done = 0
        for node, source, piece in zip(*(x[longer].tolist() for x in (lattice.nodes, lattice.sources, lattice.pieces))):
            if node != done:
                pair = tail[source] * n + piece
                stays = stable.get(pair)
                if stays is None:
                    if len(stable) >= REMEMBERED_PAIRS:
                        stable.clear()
                    stays = stable[pair] = self._stays(tail[source], piece)
                if stays:
                    tail[node], back[node], done = piece, source, node
        return self._traced(lattice.ends, np.array(tail), np.array(back))

    def _traced(self, ends: np.ndarray, tail: np.ndarray, back: np.ndarray) -> list[bytes]:
        """The pieces on the way to each of ``ends``, all words one step back at a time."""
        words, nodes = np.arange(len(ends)), ends
        steps = [(words[:0], tail[:0])]
        while len(nodes):
            on = nodes > 0
            words, nodes = words[on], nodes[on]
            steps.append((words, tail[nodes]))
            nodes = back[nodes]
        words, pieces = (np.concatenate(x) for x in zip(*reversed(steps), strict=True))
        order = np.argsort(words, kind="stable")
        words, pieces = words[order], pieces[order]
        missing = pieces < 0
        if missing.any():
            spelled = [chr(~p).encode("utf-8", "replace") for p in pieces[missing].tolist()]
            sizes = np.ones(len(pieces), dtype=np.int64)
            sizes[missing] = list(map(len, spelled))
            words, pieces, missing = (np.repeat(x, sizes) for x in (words, pieces, missing))
            pieces[missing] = [self.vocabulary.byte_ids[b] for b in b"".join(spelled)]
        ids, edges = pieces.astype("int32").tobytes(), (4 * np.searchsorted(words, np.arange(len(ends) + 1))).tolist()
        return [ids[low:high] for low, high in zip(edges, edges[1:])]


def encode(docs: DataFrame, text: str = "text", model: str | None = None, out: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of ``text`` in a column ``out``.

    Null texts get null, empty texts no ids.  Characters that no piece covers
    become one id for each of their bytes.  An existing column ``out`` is replaced.
    """
    spark = docs.sparkSession
    prepare(spark)
    shipped = Shipped(spark, tokenizer_file("piece_bpe_32k.model", model), Segmenter)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        segmenter = shipped.get()
        texts = texts.to_pylist()
        slices = ((row, part) for row, text in enumerate(texts) for part in marked_slices(text))
        ids, sizes = [], np.zeros(len(texts) + 1, dtype=np.int32)
        for row, found in looked_up(slices, segmenter.cutter, segmenter.table):
            ids.append(found)
            sizes[row + 1] += len(found) // 4
        nulls = pa.array([t is None for t in texts], pa.bool_())
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), np.frombuffer(b"".join(ids), "int32"),
                                        mask=nulls)

    return docs.withColumn(out, ids_of(F.col(text)))


def decode(encoded: DataFrame, ids: str = "ids", model: str | None = None, out: str = "text") -> DataFrame:
    """``encoded`` with the text that ``ids`` spell in a column ``out``.

    Gives back every encoded text, except that the mark pieces use for a space
    comes back as a space.  Null ids give null.
    """
    spark = encoded.sparkSession
    prepare(spark)
    shipped = Shipped(spark, tokenizer_file("piece_bpe_32k.model", model), Segmenter)

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        _, stops, joined = shipped.get().spelling.take(rows.flatten()).buffers()
        edges = np.cumsum([0, *pc.list_value_length(rows).fill_null(0).to_pylist()])
        stops = np.frombuffer(stops, "int32")[edges].tolist() if edges[-1] else [0] * len(edges)
        joined = memoryview(joined or b"")
        return pa.array([str(joined[low:high], "utf-8", "replace")[1:] if row else None
                         for row, low, high in zip(rows.is_valid().to_pylist(), stops, stops[1:])], pa.string())

    return encoded.withColumn(out, text_of(F.col(ids)))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and the length of the text they decode to."""
    coded = encode(read(spark, tables_dir, "documents").select("doc_id", "text"))
    back = decode(coded, out="decoded")
    return back.select("doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_pieces"),
                       F.char_length("decoded").cast("long").alias("decoded_chars"),
                       F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))
