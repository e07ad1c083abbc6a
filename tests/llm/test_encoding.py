"""Encoding, token files and packing, against the tokenizers library and exact round trips."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from proofbox.llm import bpe, packing, token_files
from proofbox.session import new_work_dir


@pytest.fixture(scope="module")
def library(vocabularies):
    return Tokenizer.from_file(f"{vocabularies}/word_bpe_49k.json")


def test_ids_and_decoded_text_equal_the_library(docs, odd_docs, library, vocabularies):
    path = f"{vocabularies}/word_bpe_49k.json"
    for df in (docs, odd_docs):
        rows = bpe.decode(bpe.encode(df.withColumn("content", df["text"]), path), path).collect()
        assert len(rows) == df.count()
        for r in rows:
            ids = library.encode(r.content or "", add_special_tokens=False).ids
            assert r.token_ids == ids
            assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_any_text_is_encoded_like_the_library(library, vocabularies):
    own = bpe.encoder(f"{vocabularies}/word_bpe_49k.json")

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(alphabet="abE'st12#<|>. \n 　éΣσİ́日")))
    def check(texts):
        assert own.encode(pa.array(texts, pa.string())).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in texts]

    check()


def test_long_runs_merge_like_short_ones(vocabularies, monkeypatch):
    own = bpe.WordEncoder(f"{vocabularies}/word_bpe_49k.json")
    words = [b"internationalisation", b"aaaaaaaaaaaaaaaab", b"x", b"thethethe"]
    expected = own.merge(words)
    monkeypatch.setattr(bpe, "LONG", 0)
    assert [own._merge_long(w) for w in words] == expected


def test_empty_table(spark, vocabularies):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = f"{vocabularies}/word_bpe_49k.json"
    assert bpe.encode(none, path).count() == 0
    assert packing.pack(bpe.count_tokens(none, path)).count() == 0
    files = token_files.write_files(none, new_work_dir(spark, "none"), path, 2)
    assert token_files.read_documents(spark, files).count() == 0


def test_token_files_give_back_every_document_in_order(spark, docs, odd_docs, library, vocabularies):
    for df in (docs, odd_docs):
        files = token_files.write_files(df, new_work_dir(spark, "tokens"), f"{vocabularies}/word_bpe_49k.json", 2)
        rows = sorted(token_files.read_documents(spark, files).collect(), key=lambda r: r.start)
        assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
        ids = [r.doc_id for r in rows]
        assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
        expected = sorted((-1 if r.doc_id is None else r.doc_id, zlib.crc32(np.array(
            library.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4").tobytes())) for r in df.collect())
        assert sorted((-1 if r.doc_id is None else r.doc_id, zlib.crc32(r.ids)) for r in rows) == expected


def test_sequences_are_read_in_any_order_without_copying(spark, docs, vocabularies):
    files = token_files.write_files(docs.coalesce(1), new_work_dir(spark, "tokens"), f"{vocabularies}/word_bpe_49k.json", 2)
    path, total = max(files, key=lambda f: f[1])
    file = token_files.SequenceFile(path)
    used = 0
    for i in reversed(range(len(file))):
        ids, mask = file[i]
        assert len(ids) == token_files.SEQUENCE and not ids.flags.owndata and not mask.flags.owndata
        used += int(np.unpackbits(mask).sum())
    assert used == total


def test_packing_places_every_token_once(odd_docs, docs, vocabularies):
    for df in (docs, odd_docs):
        counted = bpe.count_tokens(df.select("doc_id", "text"), f"{vocabularies}/word_bpe_49k.json")
        pieces = packing.pack(counted).collect()
        assert sum(p.n_tokens for p in pieces) == counted.groupBy().sum("n_tokens").first()[0]
        sequences = defaultdict(list)
        for p in pieces:
            if p.n_tokens:
                sequences[p.sequence_id].append((p.sequence_start, p.n_tokens, p.sequence_length))
            else:
                assert p.sequence_id is None
        for own in sequences.values():
            own.sort()
            assert own[0][0] == 0 and len({length for _, _, length in own}) == 1
            assert all(a + n == b for (a, n, _), (b, _, _) in zip(own, own[1:]))
            used, length = own[-1][0] + own[-1][1], own[0][2]
            assert length == min(x for x in packing.LENGTHS if x >= used)


def test_packing_costs_less_than_any_single_length():
    sizes = np.random.default_rng(1).geometric(1 / 700, 5000).clip(1, 8192)

    def cost(lengths):
        return sum(map(packing.sequence_cost, packing.pack_block(sizes, lengths)[2].tolist()))

    assert cost(packing.LENGTHS) < cost([8192])
    fill = sizes.sum() / packing.pack_block(sizes)[2].sum()
    assert fill > 0.97


def test_ordinary_words_are_split_together_and_get_the_same_ids(vocabularies, monkeypatch):
    from proofbox.llm import bpe
    words = ["", "It's", "ΟΔΟΣ", "́a", "á", "İx", "12ab", "no\u00a0break", "a\u0085b", "日本語", "x<|endoftext|>Y", "<|", "end"]
    words_alone, together, one_by_one = bpe.WordEncoder(f"{vocabularies}/word_bpe_49k.json"), bpe.WordEncoder(f"{vocabularies}/word_bpe_49k.json"), []
    for word in words:
        words_alone.learn([word])
    split = bpe.WordEncoder._pieces
    monkeypatch.setattr(bpe.WordEncoder, "_pieces", lambda self, word: one_by_one.append(word) or split(self, word))
    together.learn(words)
    assert together.known == words_alone.known and one_by_one == ["x<|endoftext|>Y", "<|"]
