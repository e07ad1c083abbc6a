"""Clusters, top products and aligned tokens against plain versions."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from proofbox.llm import alignment, centroids, top_products
from proofbox.llm.bpe import byte_symbols

SCHEMA = "vec_id long, embedding array<float>, distance long, cluster string, score string"


def invented_vectors(n, length, seed):
    """Loose groups of vectors, some of them repeated often, and odd ones."""
    rng = np.random.default_rng(seed)
    around = rng.normal(0, 0.3, (5, length))
    rows = [(i, (around[i % 5] + rng.normal(0, 0.2, length)).tolist()) for i in range(n)]
    rows += [(n + i, around[0].tolist()) for i in range(n // 3)]
    rows += [(-1, None), (-2, []), (-3, [float("nan")] * length), (-4, [float("inf")] * length), (-5, [0.1] * (length - 1) + [None]),
             (-6, [0.5] * (length + 3)), (-7, [0.0] * length), (-8, [1e30] * length), (-20, [-100.5] * length)]
    return [(i, v, 7, "old", None) for i, v in rows]


def whole(row, length=None):
    v = row[1]
    if v is None or any(x is None or not math.isfinite(x) or abs(x) > 1e6 for x in v) or length not in (None, len(v)):
        return None
    return [math.floor(64 * float(np.float32(x))) for x in v]


def plain_clusters(vectors, k, rounds):
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centres, x = np.array([vectors[i] for i in ids]), np.array(list(vectors.values()))
    for turn in range(rounds + 1):
        squared = ((x[:, None] - centres[None]) ** 2).sum(2)
        own = squared.argmin(1)
        if turn < rounds:
            centres = np.array([x[own == c].sum(0) // (own == c).sum() if (own == c).any() else centres[c] for c in range(len(centres))])
    return {i: (int(c), int(d)) for i, c, d in zip(vectors, own, squared.min(1))}, centres


@pytest.mark.parametrize("k, rounds", [(7, 9), (1, 2), (5000, 2)])
def test_clusters_equal_those_of_comparing_all(spark, k, rounds):
    rows = invented_vectors(400, 8, k)
    members, centres = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), k=k, rounds=rounds, length=8)
    vectors = {r[0]: v for r in rows if (v := whole(r, 8))}
    expected, expected_centres = plain_clusters(vectors, k, rounds)
    assert {r.vec_id: (r.cluster, r.distance) for r in members.collect()} == expected
    assert members.count() == len(expected) and (centres == expected_centres).all()


def test_rounds_compare_expired_vectors_only(spark, monkeypatch):
    compared, run = [], centroids._compared
    monkeypatch.setattr(centroids, "_compared", lambda *args: compared.append(run(*args)) or compared[-1])
    rows = [(i, [float(i % 2) * 9 + i % 7 / 10, 1.0], 0, "", "") for i in range(700)]
    centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=2, rounds=6, length=2)
    counts = [df.count() for df in compared]
    assert counts[0] == 700 and counts[-1] == 0


@pytest.mark.parametrize("cells, k", [((64 * 64, 16 * 64), 5), ((1 << 18, 1 << 15), 600)])
def test_top_products_equal_those_of_all_pairs(spark, monkeypatch, cells, k):
    monkeypatch.setattr(top_products, "INDEX_CELLS", cells[0])
    monkeypatch.setattr(top_products, "QUERY_CELLS", cells[1])
    rows = invented_vectors(400, 8, k)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = top_products.top_products(df, F.col("vec_id") % 20 == 0, k=k)
    vectors = {r[0]: v for r in rows if (v := whole(r)) is not None}
    expected = []
    for q in (i for i in vectors if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_empty_vectors(spark):
    none = spark.createDataFrame([(1, None, 0, "", "")], SCHEMA)
    assert centroids.cluster_vectors(none)[0].count() == 0
    assert top_products.top_products(none, F.col("vec_id") > 0).count() == 0


def plain_alignment(rows, path_a, path_b):
    a, b = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    byte = {symbol: i for i, symbol in enumerate(byte_symbols())}
    out, pairs = [], Counter()
    for doc_id, text in rows:
        ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        parts_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        groups, links = [], []
        if text and b"".join(parts_a) == b"".join(parts_b) == f" {text}".encode():
            end_a, end_b = (np.cumsum([len(p) for p in parts]).tolist() for parts in (parts_a, parts_b))
            start = (0, 0)
            for end in sorted({*end_a} & {*end_b}):
                after = end_a.index(end) + 1, end_b.index(end) + 1
                own_a, own_b = ids_a[start[0]:after[0]], ids_b[start[1]:after[1]]
                groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
                links.append((own_a[-1], own_b[-1]))
                start = after
        else:
            ids_a, ids_b = [], []
        pairs.update(links)
        out.append((doc_id, len(ids_a), len(ids_b), groups, links))
    highest = Counter()
    for (_, i), n in pairs.items():
        highest[i] = max(highest[i], n)
    return [(i, n_a, n_b, len(groups), len(links), sum(pairs[x] == highest[x[1]] for x in links), sum(pairs[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, n_a, n_b, groups, links in out]


def test_aligned_tokens_equal_those_of_whole_texts(spark, docs, vocabularies):
    paths = f"{vocabularies}/byte_bpe_50k.json", f"{vocabularies}/piece_bpe_32k.model"
    # Invented texts: white space of all kinds, signs that a vocabulary can't give back, special tokens.
    odd = [None, "", " ", "a  b ", " a", "a\n\nb", "\n", " \n x", "x;\r\ny \r", "a\tb\x0bc", "a▁b", "<s>x</s> <|endoftext|>", "a\xa0b　c  ",
           "  \x1e", "日本語 한국어\n\n अनु ꟊ \U00031350", "it's\n's 's", "é \x85 a", "x" * 3000, "same words " * 200]
    rows = [(r.doc_id, r.text) for r in docs.limit(150).collect()] + [(n if n % 3 else None, t) for n, t in enumerate(odd + odd)]
    df = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, n_a string").repartition(4)
    found = map(tuple, alignment.link_quality(df, *paths).collect())
    assert sorted(found, key=str) == sorted(plain_alignment(rows, *paths), key=str)
    assert alignment.link_quality(df.where("false"), *paths).count() == 0
