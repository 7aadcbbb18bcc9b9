"""Chat formatting by round trip, vector operators against brute force."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import chat, search, vectors

# Made-up chat turns: control strings, escapes, nulls and emoji.
TURNS = [(1, 0, "user", "hi <|end|> <\\|x"), (1, 1, "assistant", " ok\n\n<|text|>"), (1, 2, None, None),
         (1, 3, "assistant", "🙂<"), (1, 4, "assistant", "| done "), (2, 0, "assistant", None), (2, 0, "assistant", None),
         (None, None, "user", "alone")]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    got = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    for conv in (1, 2, None):
        own = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv]["loss_chars"] == len(learned)
        assert got[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def _vectors(spark, n=700):
    r = np.random.default_rng(3)
    base = r.normal(size=(n, 16)).astype(np.float32)
    base[100:160] = base[0] + r.normal(size=(60, 16)).astype(np.float32) * 0.15  # near copies
    base[200:230] = base[1]  # exact copies
    rows = [(k, v.tolist()) for k, v in enumerate(base)]
    odd = [(1000, None), (1050, [0.0] * 16), (1001, [1.0, None]), (1002, [float("nan")] * 16), (1003, [float("inf"), 1.0])]
    return base.astype(float), spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")


@pytest.mark.parametrize("centres", [4096, 4])
def test_near_duplicate_vectors(spark, monkeypatch, centres):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 40)
    monkeypatch.setattr(vectors, "CENTRES", centres)  # few centres make cells of two levels
    base, table = _vectors(spark)
    table = table.union(spark.createDataFrame([(None, base[0].tolist())] * 2, table.schema))
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    root = np.arange(len(base))
    for _ in range(len(base)):
        root = np.minimum(root, np.where(links, root[None, :], len(base)).min(axis=1))
    rows = vectors.near_duplicate_vectors(table).collect()
    got = {r["vec_id"]: r for r in rows}
    assert len(rows) == table.count() and tuple(got[None]) == (None, 0, None, False)
    found = sum(got[k]["n_links"] for k in range(len(base)))
    assert 0.9 * links.sum() <= found <= links.sum()
    assert np.mean([got[k]["component_id"] == root[k] for k in range(len(base))]) > 0.97
    assert all(got[k]["n_links"] == 0 and got[k]["kept"] for k in (1000, 1001, 1002, 1003, 1050))


def test_top_k_is_exact(spark):
    base, table = _vectors(spark)
    steps = np.floor(base * 256)
    good = table.where(vectors.usable(F.col("embedding")) & (F.col("vec_id") < 1000))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    got = search.top_k(good.select("vec_id", whole.alias("v")), "vec_id % 50 = 0").collect()
    want = set()
    for q in range(0, len(base), 50):
        scores = steps @ steps[q]
        order = [k for k in np.lexsort((np.arange(len(base)), -scores)) if k != q][:5]
        want |= {(q, rank, int(k), int(scores[k])) for rank, k in enumerate(order, 1)}
    assert {tuple(r) for r in got} == want


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.near_duplicate_vectors(none).count() == 0
    assert search.top_k(none.select("vec_id", F.col("embedding").cast("array<double>").alias("v")), "true").count() == 0
