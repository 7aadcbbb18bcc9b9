"""Near-duplicate texts by SimHash, found around the words of a covering code.

Two fingerprints that differ in few bits agree almost wholly on one half of their
bits.  On 31 bits of each half, the codewords of a perfect Hamming code serve as
anchors: every value lies within one bit of exactly one anchor.  A fingerprint is
filed at its own anchor and sent to every anchor within that radius plus the
half's share of the threshold, so each near pair meets at an anchor, and only
fingerprints that meet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read
from strata.llm.workers import forget, plain_words, prepare
from strata.operators.graph import component_links
from strata.session import checkpoint_root

#: Words of a shingle and bits in which near copies may differ.
SHINGLE_WORDS, MAX_BITS = 3, 2
_BITS = 31  # length of the code
_HASHES = 1 << 15  # shingle hashes that are summed at a time


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is in over half of the shingles' XXH64.

    Words are what stands between ASCII white space, with A-Z in lower case.  A
    text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    ones, n, carried = np.zeros(64, dtype=np.int64), 0, []
    k, digest = words_per_shingle, xxhash.xxh64_intdigest
    for words in plain_words(text):
        words = carried + words
        carried = words[-(k - 1):] if k > 1 else []
        for at in range(0, len(words) - k + 1, _HASHES):
            part = words[at:at + _HASHES + k - 1]
            shingles = map(b" ".join, zip(*(part[i:] for i in range(k)), strict=False))
            hashes = np.array([digest(s, 42) for s in shingles], dtype="<u8")
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            n += len(hashes)
    if not n and carried:
        return digest(b" ".join(carried), 42)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, text: str = "text", words_per_shingle: int = SHINGLE_WORDS,
                 out: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of ``text`` as a signed 64-bit ``out``; null counts as empty."""
    prepare(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget()
        for texts in batches:
            found = np.array([fingerprint(t, words_per_shingle) for t in texts], dtype=np.uint64)
            yield pd.Series(found.view(np.int64))

    return docs.withColumn(out, simhash(F.col(text)))


def _syndrome(half: Column) -> Column:
    """Number of the bit (from 1) in which a value differs from its anchor, 0 if in none."""
    checks = [sum(1 << (p - 1) for p in range(1, _BITS + 1) if p >> c & 1) for c in range(5)]
    return reduce(lambda a, b: a + b,
                  [(F.bit_count(half.bitwiseAND(F.lit(m))) % 2) * (1 << c) for c, m in enumerate(checks)])


def _flips(spark: SparkSession, weight: int) -> DataFrame:
    """``(syndrome, flip)``: the changes of up to ``weight`` bits that lead to an anchor."""
    rows = []
    for w in range(weight + 1):
        for bits in combinations(range(1, _BITS + 1), w):
            rows.append((reduce(lambda a, b: a ^ b, bits, 0), sum(1 << (b - 1) for b in bits)))
    return spark.createDataFrame(rows, "syndrome int, flip long")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)``, a < b: the distinct values of column ``fingerprint`` that differ in
    ``max_bits`` bits or fewer, each pair once."""
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must be 0 to 5")
    spark = prints.sparkSession
    share = max_bits // 2  # bits in which the closer half may differ
    values = prints.select("fingerprint").distinct()
    halves = values.select("fingerprint", F.posexplode(F.array(
        F.col("fingerprint").bitwiseAND(F.lit((1 << _BITS) - 1)),
        F.shiftrightunsigned("fingerprint", 32).bitwiseAND(F.lit((1 << _BITS) - 1)))).alias("side", "half"))
    halves = halves.withColumn("syndrome", _syndrome(F.col("half")).cast("int"))
    own = F.when(F.col("syndrome") == 0, F.lit(0).cast("long")).otherwise(F.expr("shiftleft(1L, syndrome - 1)"))
    filed = halves.select("side", F.col("half").bitwiseXOR(own).alias("anchor"), F.col("fingerprint").alias("a"))
    # The table of flips has at most 36,457 rows whatever the input.
    sent = (halves.join(F.broadcast(_flips(spark, 1 + share)), "syndrome")
            .select("side", F.col("half").bitwiseXOR(F.col("flip")).alias("anchor"), F.col("fingerprint").alias("b")))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return filed.join(sent, ["side", "anchor"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id, group, text_hash)`` for every row of ``docs``.

    Rows are linked if their fingerprints differ in ``max_bits`` bits or fewer;
    ``component_id`` is the smallest id that links lead to, and ``group`` a fingerprint that
    stands for them.  Equal fingerprints are
    one vertex of the graph, so large groups of copies cost no more than one text.
    Null and empty texts have fingerprint 0 and link like others; rows with a null
    id take part under the smallest known id of their group, and repeated rows stay.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    prints = (fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text",
                           words_per_shingle)
              .select("doc_id", "fingerprint", F.xxhash64("text").alias("text_hash")).checkpoint())
    links = near_links(prints, max_bits).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    groups = component_links(links).select(F.col("id").alias("fingerprint"), F.col("component").alias("root"))
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = (smallest.join(groups, "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    member = rooted.join(first, "root").select("fingerprint", "component_id", F.col("root").alias("group"))
    return prints.join(member, "fingerprint").select("doc_id", "fingerprint", "component_id", "group", "text_hash")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the one with the smallest id.

    Rows without an id stay only if nothing in their group has one.
    """
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = (near_duplicates(docs, doc_id, text, words_per_shingle, max_bits).groupBy("group").agg(F.min(named).alias("k"))
            .select(F.coalesce("k.doc_id", "k.text_hash").alias("_doc"), F.col("k.text_hash").alias("_hash")))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.coalesce(F.col(doc_id), F.xxhash64(text)).alias("_doc"),
                       F.xxhash64(text).alias("_hash"))
    again = Window.partitionBy("_doc", "_hash").orderBy(F.xxhash64("_row"))  # repeated rows
    return (rows.join(kept, ["_doc", "_hash"]).withColumn("_n", F.row_number().over(again)).where("_n = 1")
            .select("_row.*"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
