"""Token counts of texts by byte-pair merging, without making the tokens.

A word starts as one symbol per character.  A heap holds the adjacent pairs that
the vocabulary can merge, best score first and leftmost among equals; symbols form a
linked list, so each merge touches its two neighbours only.  The count is the
number of first symbols minus the merges, plus the extra bytes of characters the
vocabulary lacks.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.pieces import MARK, PieceVocabulary
from strata.llm.tables import read
from strata.llm.workers import Shipped, WordMemory, marked_words, prepare, tokenizer_file, word_groups


def merge(word: str, scores: dict[str, float]) -> tuple[list[int], int]:
    """Merge the characters of ``word``; gives where each symbol ends (0: merged away) and the merges."""
    n = len(word)
    end = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = []
    get = scores.get
    for i in range(n - 1):
        s = get(word[i:i + 2])
        if s is not None:
            heap.append((-s, i, i + 2))
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, stop = heapq.heappop(heap)
        mid = end[i]
        if not mid or mid >= n or end[mid] != stop:
            continue  # one of the two symbols has been merged since
        end[i], end[mid] = stop, 0
        merges += 1
        if stop < n:
            before[stop] = i
            s = get(word[i:end[stop]])
            if s is not None:
                heapq.heappush(heap, (-s, i, end[stop]))
        j = before[i]
        if j >= 0:
            s = get(word[j:stop])
            if s is not None:
                heapq.heappush(heap, (-s, j, stop))
    return end, merges


def merged_count(word: str, scores: dict[str, float]) -> int:
    """Tokens of one marked word; a character without a piece counts its bytes."""
    symbols = len(word) + sum(len(c.encode("utf-8", "replace")) - 1 for c in word if c not in scores)
    return symbols - merge(word, scores)[1]


class _Counter:
    def __init__(self, model: bytes):
        scores = PieceVocabulary(model).scores
        self.memory = WordMemory(lambda words: [merged_count(w.replace(" ", MARK), scores) for w in words])


def count_tokens(docs: DataFrame, text: str = "text", model: str | None = None,
                 out: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in a column ``out``.

    ``model`` is a SentencePiece byte-pair file with byte fallback; the count is
    that of its library without begin and end.  A null or empty text has none.
    Rows and their other columns stay as they are; a column ``out`` is replaced.
    """
    spark = docs.sparkSession
    prepare(spark)
    shipped = Shipped(spark, tokenizer_file("piece_bpe_32k.model", model), _Counter)

    @F.pandas_udf("long")
    def count(texts):
        import pandas as pd

        memory = shipped.get().memory
        n = [0] * len(texts)
        for row, words in word_groups(texts, marked_words, memory):
            n[row] += sum(map(memory.__getitem__, words))
        return pd.Series(n, dtype="int64")

    return docs.withColumn(out, count(F.col(text)))


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit``."""
    docs = read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (count_tokens(docs)
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
