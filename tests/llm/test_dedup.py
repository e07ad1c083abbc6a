"""Line, exact and near deduplication against brute-force versions."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from proofbox.llm import components, exact_dedup, line_dedup, near_dedup
from proofbox.llm.text import WHITE_SPACE, shingle_sets

TO_LOWER = str.maketrans(line_dedup.UPPER, line_dedup.LOWER)


def line_key(line):
    return line.strip(WHITE_SPACE).translate(TO_LOWER)


def test_shared_lines_stay_in_the_last_document_only(docs, odd_docs):
    for df in (docs, odd_docs):
        holders = defaultdict(set)
        rows = df.collect()
        for r in rows:
            for line in (r.text or "").split("\n"):
                if r.doc_id is not None and len(line_key(line)) >= 20:
                    holders[line_key(line)].add(r.doc_id)
        expected = []
        for r in rows:
            lines = (r.text or "").split("\n")
            kept = [x for x in lines if r.doc_id is None or len(own := holders[line_key(x)]) < 3 or max(own) == r.doc_id]
            expected.append((str(r.doc_id), len(lines), len(lines) - len(kept), "\n".join(kept)))
        found = [(str(r.doc_id), r.n_lines, r.n_dropped, r.text or "") for r in line_dedup.drop_shared_lines(df).collect()]
        assert sorted(found) == sorted(expected)


def test_bitmaps_reach_over_several_words(spark):
    many = [f"line number {i} of a long text" for i in range(400)]
    shared = [x for i, x in enumerate(many) if i % 130 == 1 or i > 390]
    rows = [(1, "\n".join(many)), (2, "\n".join(shared)), (3, "\n".join(shared))]
    out = {r.doc_id: r for r in line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[1].text.split("\n") == [x for x in many if x not in shared]
    assert out[2].text == "" and out[2].n_dropped == len(shared) and out[3].n_dropped == 0


def weak_digest(text):
    return F.length(text) % 3


@pytest.mark.parametrize("digest", [exact_dedup.sha256, weak_digest])
def test_copies_are_found_even_where_digests_collide(docs, odd_docs, digest):
    for df in (docs, odd_docs):
        groups = defaultdict(list)
        rows = [(r.doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")) for r in df.collect()]
        for i, text in rows:
            groups[text].append(i)
        expected = []
        for i, text in rows:
            keep = min((x for x in groups[text] if x is not None), default=None)
            expected.append(str((i, keep, len(groups[text]), i == keep, hashlib.sha256(text.encode()).hexdigest())))
        assert sorted(str(tuple(r)) for r in exact_dedup.mark_copies(df, digest=digest).collect()) == sorted(expected)


def brute_force_groups(rows, size, percent=80):
    sets = shingle_sets([t for _, t in rows], size)
    groups = components.UnionFind()
    for a in range(len(rows)):
        for b in range(a):
            shared = len(np.intersect1d(sets[a], sets[b]))
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                groups.union(rows[a][0], rows[b][0])
    return {i: (len(s), groups.find(i)) for (i, _), s in zip(rows, sets)}


def test_near_duplicates_equal_all_pairs(docs):
    expected = brute_force_groups([(r.doc_id, r.text) for r in docs.collect()], 4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.mark_near_duplicates(docs, shingle=4).collect()}
    assert found == expected


def test_chains_of_edited_copies_are_one_group(spark):
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(40):  # each copy changes one more word, so that the last has little of the first
        rows.append((100 - i, " ".join(words)))
        words[i * 7] = f"changed{i}"
    found = near_dedup.mark_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {61} and [r.doc_id for r in found if r.kept] == [61]


def test_buckets_are_compared_across_groups_only(spark):
    rows = spark.createDataFrame([(7, n) for n in (1, 2, 3, 4, 5)] + [(8, 1), (8, 2), (9, 6)], "bucket long, node long")
    groups = spark.createDataFrame([(n, 1) for n in (1, 2, 3)], "node long, component long")
    seen = set()
    for turn in range(40):
        found = {(r.a, r.b) for r in near_dedup.pairs_across_groups(rows, groups, turn).collect()}
        assert len(found) in (2, 4)
        seen |= found
    assert seen == {(a, b) for a in (1, 2, 3) for b in (4, 5)} | {(4, 5)}


def test_no_link_is_lost_in_a_large_family_of_edited_copies(spark):
    random = np.random.default_rng(1)
    rows = []
    for i in range(700):  # most copies are too unlike each other, so that links are few
        words = [f"w{k}" for k in range(304)]
        for k in random.choice(304, 6, replace=False):
            words[k] = f"changed{i}x{k}"
        rows.append((i, " ".join(words)))
    found = near_dedup.mark_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force_groups(rows, 5)


def test_odd_rows_have_defined_near_duplicates(odd_docs, spark):
    found = near_dedup.mark_near_duplicates(odd_docs, shingle=4).collect()
    assert len(found) == odd_docs.count()
    by_id = {r.doc_id: r for r in found}
    assert by_id[4].n_shingles == 0 and by_id[5].kept and by_id[6].component_id == 6
    assert by_id[12].component_id == 11 and not by_id[12].kept
    assert all(r.kept and r.component_id is None for r in found if r.doc_id is None)
    assert near_dedup.mark_near_duplicates(odd_docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    random = np.random.default_rng(3)
    pool = random.integers(1, 1 << 63, 3000, dtype=np.uint64)
    for n in (5, 60, 1000):
        errors = []
        for _ in range(30):
            drawn = random.permutation(pool)[:n * 3 // 2]
            a, b = np.unique(drawn[:n]), np.unique(drawn[n // 2:])
            one, other = near_dedup.signatures([a, b])
            errors.append((one == other).mean() - len(np.intersect1d(a, b)) / len(np.union1d(a, b)))
        assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.05


def test_components_of_random_graphs_and_a_long_chain(spark, monkeypatch):
    monkeypatch.setattr(components, "LAST_LINKS", 20)
    random = np.random.default_rng(5)
    links = [tuple(x) for x in random.integers(0, 900, (600, 2)).tolist()] + [(i, i + 1) for i in range(5000, 5400)]
    expected = components.UnionFind()
    for a, b in links:
        expected.union(a, b)
    found = components.components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    assert {r.node: r.component for r in found} == {x: expected.find(x) for x in {x for link in links if link[0] != link[1] for x in link}}


def test_few_ids_are_sent_to_the_texts(spark, monkeypatch):
    from proofbox.llm import near_dedup
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(6)] + [(2, "again"), (None, "no id")], "doc_id long, text string")
    nodes = spark.createDataFrame([(2,), (2,), (5,)], "node long")
    found = []
    for most, join in ((near_dedup.SENT_IDS, "BroadcastHashJoin"), (0, "ShuffledHashJoin")):
        monkeypatch.setattr(near_dedup, "SENT_IDS", most)
        texts = near_dedup.texts_of(nodes, docs)
        assert join in texts._jdf.queryExecution().executedPlan().toString()
        found.append(sorted(map(tuple, texts.collect())))
    assert found[0] == found[1] == [(2, "again"), (2, "text 2"), (5, "text 5")]


def test_only_buckets_of_several_documents_go_on(spark):
    nodes = spark.createDataFrame([(3, 9, [1, 2]), (5, 8, [1, 7]), (4, 7, [2, 1]), (6, 6, [8, 9])], "node long, n_shingles long, bands array<long>")
    found = sorted(map(tuple, near_dedup.shared_buckets(nodes).select("bucket", "node", "n_shingles", "first").collect()))
    assert found == [(1, 3, 9, 3), (1, 4, 7, 3), (1, 5, 8, 3), (2, 3, 9, 3), (2, 4, 7, 3)]


def test_a_task_has_one_python_worker_at_a_time(spark, monkeypatch):
    plans = []

    def seen(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return components.components(links)

    monkeypatch.setattr(near_dedup, "components", seen)
    assert near_dedup.mark_near_duplicates(spark.createDataFrame([(1, "a b c"), (2, "A b c")], "doc_id long, text string")).count() == 2
    assert plans and not any("MapInArrow" in p for p in plans)
