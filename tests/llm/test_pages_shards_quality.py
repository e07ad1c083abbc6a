"""Archives, shards, quality rules and toxicity."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from proofbox.llm import fertility, files, sharding, toxicity, warc
from proofbox.llm.text import WHITE_SPACE


def test_pages_come_back_from_their_archives(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url", "html")
    big = "<p>made-up page</p>" * 100
    odd = spark.createDataFrame([(-1, None, None), (-2, "http://x/\r\nInjected: 1", "é\r\n\r\nWARC/1.1\r\n"), (-3, "", big), (-4, "u", big),
                                 (None, "u", big), (-5, "u", "small"), (-6, "u", "small")], pages.schema)
    pages = pages.union(odd)
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    last = defaultdict(lambda: -10**9)
    for i, html in rows:
        if i is not None:
            last[html] = max(last[html], i)
    expected = []
    for i, html in rows:
        stored = len(html) < 1000 or i is None or last[html] == i
        expected.append(str((i, len(html), hashlib.sha1(html).hexdigest(), *(("response", None) if stored else ("revisit", last[html])),
                             html if stored else None)))
    found = warc.archive_pages(pages).collect()
    assert sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                       None if r.payload is None else bytes(r.payload))) for r in found) == sorted(expected)
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_normaliser_gives_each_record_its_own_member(spark, tmp_path):
    wanted = [warc.record(i, None, b"x" * i * 1000, "00" * 20, None) for i in range(5)]
    with files.new_file(f"{tmp_path}/in/a.warc.gz") as out:
        deflate = zlib.compressobj(wbits=31)
        out.write(deflate.compress(b"".join(wanted)) + deflate.flush())
    index = warc.normalise(spark.createDataFrame([(f"{tmp_path}/in/a.warc.gz",)], "archive string"), f"{tmp_path}/out").collect()
    with open(f"{tmp_path}/out/a.warc.gz", "rb") as f:
        data = f.read()
    assert [zlib.decompress(data[r.offset:r.offset + r.length], wbits=31) for r in index] == wanted
    assert sorted(warc.read_index(spark, f"{tmp_path}/out").collect()) == sorted(index)


def test_shards_are_balanced_and_gapless(docs, odd_docs):
    for df in (docs, odd_docs, docs.limit(3), docs.limit(0)):
        rows = sharding.assign_shards(df.select("doc_id"), n_shards=7).collect()
        assert len(rows) == df.count()
        slots = defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        sizes = [len(slots[k]) for k in range(7)]
        assert max(sizes) - min(sizes) <= 1


def test_few_rows_move_when_rows_are_added(docs):
    before = {r.doc_id: r.shard for r in sharding.assign_shards(docs.select("doc_id")).collect()}
    more = docs.select("doc_id").union(docs.select(F.col("doc_id") + 10_000).limit(10))
    after = {r.doc_id: r.shard for r in sharding.assign_shards(more).collect()}
    assert sum(after[i] != s for i, s in before.items()) < 0.3 * len(before)


def test_base_counts_equal_plain_loops(docs, odd_docs, vocabularies):
    for df in (docs, odd_docs):
        expected = []
        for r in df.collect():
            words, spots = re.findall(r"[^\x20\x09-\x0D]+", r.text or ""), defaultdict(list)
            for k in range(len(words) - 4):
                spots[tuple(words[k:k + 5])].append(k)
            covered = {k + d for own in spots.values() if len(own) > 1 for k in own for d in range(5)}
            lines = [x for x in (r.text or "").split("\n") if x.strip(WHITE_SPACE)]
            expected.append((len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in r.text or ""), len(lines) - len(set(lines)), len(covered)))
        found = fertility.measure(df, f"{vocabularies}/piece_bpe_32k.model").collect()
        assert sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == sorted(expected)
        assert fertility.judge(df, f"{vocabularies}/piece_bpe_32k.model").count() == len(found)


def test_symbol_noise_is_rejected_and_prose_kept(spark, vocabularies):
    """Both kinds of text are invented: words drawn at random, some with signs stuck to them."""
    random = np.random.default_rng(2)
    stems = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "r", "s", "l")]

    def word():
        return "".join(random.choice(stems, 3))

    rows = []
    for i in range(600):
        noisy = i % 20 == 0
        rows.append((i, " ".join(word() + (random.choice(["$$$", "%%%", "###"]) if noisy else "") for _ in range(120)), "en"))
    verdicts = fertility.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), f"{vocabularies}/piece_bpe_32k.model").collect()
    assert np.mean([r.kept for r in verdicts if r.doc_id % 20]) > 0.97
    assert np.mean([r.kept for r in verdicts if r.doc_id % 20 == 0]) < 0.1


def test_rare_languages_are_not_judged_by_common_ones(spark):
    def row(lang, size, value):
        return lang, size, False, value, 0.0, 5.0
    rows = [row("en", 12, 4.5)] * 100 + [row("fi", 12, 2.0)] * 3 + [row("el", 12, 1.5)] * 15 + [row("el", 13, 1.5)] * 15
    measured = spark.createDataFrame(rows, "__lang string, __size int, base_failed boolean, chars_per_token double, byte_share double, token_entropy double")
    found = {(r["__lang"], r["__size"]): (r.chars_per_token_low, r.chars_per_token_high) for r in fertility.bands(measured).collect()}
    assert found == {("en", 12): pytest.approx((4.3, 4.7)), ("el", 12): pytest.approx((1.3, 1.7)), ("el", 13): pytest.approx((1.3, 1.7))}


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts; the insults of one class are made-up words that share a stem."""
    random = np.random.default_rng(4)
    stems, rows = ["ba", "ter", "lin", "mo", "ka", "ser", "dor", "ul"], []
    for i in range(900):
        words = ["".join(random.choice(stems, random.integers(1, 4))) for _ in range(random.integers(20, 400))]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(3):
                words[random.integers(len(words))] = "grizp" + random.choice(["", "en", "ol", "um", "ix", "arg"])
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_toxic_texts_are_found(labelled, odd_docs):
    model = toxicity.fit(labelled.where("doc_id % 3 > 0"))
    found = toxicity.score(labelled.where("doc_id % 3 = 0"), model).collect()
    right = Counter((r.toxic, r.toxicity >= 0.5) for r in found)
    assert right[1, False] + right[0, True] <= 0.02 * len(found)
    scores = [r.toxicity for r in toxicity.score(odd_docs, model).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)


def test_models_too_large_for_memory_give_the_same_scores(labelled, odd_docs):
    small, large = toxicity.fit(labelled), toxicity.fit(labelled, max_runs=10)
    for df in (labelled.limit(200), odd_docs):
        one, other = (sorted((str(r.text), r.mean_evidence, r.strongest_evidence, r.toxicity) for r in toxicity.score(df, m).collect())
                      for m in (small, large))
        assert [r[0] for r in one] == [r[0] for r in other]
        assert np.allclose([r[1:] for r in one], [r[1:] for r in other])


def test_without_labels_every_score_is_even(odd_docs, labelled):
    model = toxicity.fit(labelled.limit(0))
    assert {r.toxicity for r in toxicity.score(odd_docs, model).collect()} == {0.5}
