"""Exact, near and passage deduplication against brute force."""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from fundlake.llm import exact_dedup, lattice, passages, simhash
from fundlake.llm.common import connected_components, join_labels


def components(ids, links):
    """Smallest id reachable from each id."""
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_cuckoo_index_inserts_deletes_and_grows():
    index, keys = exact_dedup.CuckooIndex(buckets=4), [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    for i, key in enumerate(keys):
        index.add(key, i, 1)
    index.add(keys[7], 9000, 2)
    assert index.find(keys[7])[1:] == [9000, 3] and index.size == 3000
    assert all(index.remove(key) for key in keys[::2]) and not index.remove(keys[0])
    assert [index.find(key) is None for key in keys] == [i % 2 == 0 for i in range(3000)]


def test_exact_duplicates(docs, corpus):
    got = {row.doc_id: row for row in exact_dedup.exact_duplicates(docs).collect()}
    assert len(got) == len(corpus)
    for doc_id, text in corpus:
        same = [i for i, other in corpus if (other or "") == (text or "")]
        row = got[doc_id]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), doc_id == max(same))
        assert row.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({text or "" for _, text in corpus})


def test_removed_texts_leave_the_index(docs, corpus):
    index = exact_dedup.build_index(docs)
    gone = docs.where("doc_id <= 10")
    left = {row.digest for row in exact_dedup.remove_texts(index, gone).collect()}
    texts = {text or "" for _, text in corpus} - {text or "" for i, text in corpus if i <= 10}
    assert left == {hashlib.sha256(text.encode()).digest() for text in texts}


def test_simhash_groups(docs, corpus):
    prints = {}
    for doc_id, text in corpus:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = components(prints, links)
    got = simhash.near_duplicates(docs).collect()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in got} == {
        i: (f"{prints[i]:016x}", want[i]) for i in prints}


def test_hot_band_is_split_without_losing_links(spark):
    """Fingerprints that all share a band are dealt out as pairs of parts."""
    random = np.random.default_rng(1)
    prints = [int(x) for x in np.unique(random.integers(0, 1 << 12, 900))]
    nodes = spark.createDataFrame([(x, x) for x in prints], "simhash bigint, node bigint")
    found = connected_components(simhash.link_fingerprints(nodes, radius=1, split_at=100)).collect()
    links = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 1]
    labels = join_labels(np.arange(len(prints)), *np.searchsorted(prints, np.array(links)).T)
    want = {prints[i]: prints[k] for i, k in enumerate(labels.tolist())}
    linked = {i for link in links for i in link}
    assert {row.id: row.component_id for row in found} == {i: want[i] for i in linked}


def test_repeated_passages(docs, corpus):
    first = {}
    texts = [(i, (text or "").split()) for i, text in corpus]
    for i, words in texts:
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at:at + 13]), i)
    got = {row.doc_id: row for row in passages.remove_repeated_passages(docs).collect()}
    removed = 0
    for i, words in texts:
        gone = {at + k for at in range(len(words) - 12) if first[tuple(words[at:at + 13])] < i for k in range(13)}
        kept = " ".join(word for at, word in enumerate(words) if at not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words), len(gone), kept)
        removed += len(gone)
    assert removed > 200


def test_shared_passages_load_no_single_group(spark):
    """A passage of every document is confirmed in groups that none of them outgrows."""
    passage = " ".join(f"word{i}" for i in range(13))
    batch = pa.record_batch([pa.array(range(4000)), pa.array([passage] * 4000)], names=["doc_id", "text"])
    sizes = [len(row) // 8 for rows in passages._gather(13, 50)(iter([batch])) for row in rows.column("docs").to_pylist()]
    assert sum(sizes) == 4000 and max(sizes) <= 80


def test_rows_that_repeat_an_id_keep_their_passages(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    twice = spark.createDataFrame([(4, passage), (4, passage), (5, f"new {passage}")], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.n_removed) for r in passages.remove_repeated_passages(twice).collect()) == [(4, 0), (4, 0), (5, 20)]


def test_similar_vectors(spark):
    random = np.random.default_rng(2)
    base = random.standard_normal((60, 16))
    close = base[:30] + 0.15 * random.standard_normal((30, 16))
    vectors = [*base.tolist(), *close.tolist(), *[base[0].tolist()] * 5]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf"), *[1.0] * 15]]
    rows = [(i, v, 1) for i, v in enumerate([*vectors, *odd])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, node int")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close_by = units @ units.T >= 0.9
    links = [(a, b) for a, b in combinations(range(len(vectors)), 2) if close_by[a, b]]
    want = components(range(len(rows)), links)
    for split_at in (20_000, 7):
        got = {row.vec_id: row for row in lattice.near_duplicate_vectors(table, split_at=split_at).collect()}
        assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {
            i: (sum(i in link for link in links), want[i], want[i] == i) for i, *_ in rows}


def test_vectors_of_any_length_and_size_are_compared(spark):
    """Short vectors among long ones, and components whose squares overflow or vanish."""
    vectors = [*np.eye(12).tolist(), [1.0, 2.0], [2.0, 4.1], [1.0, 2.0], [-1.0, 2.0], [1e200, 2e200], [1e-200, 2e-200, 0.0], [5e-324, 1e-323, 0.0],
               [7.0], [0.1], [-3.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    got = {row.vec_id: (row.n_links, row.component_id) for row in lattice.near_duplicate_vectors(table).collect()}
    assert all(got[i] == (0, i) for i in (*range(12), 15, 21))
    assert all(got[i] == (3, 12) for i in (12, 13, 14, 16))
    assert got[17] == got[18] == (1, 17) and got[19] == got[20] == (1, 19)


def test_lattice_recall():
    """Of pairs right at the threshold, at least nine in ten share a cell."""
    random = np.random.default_rng(3)
    a, b = random.standard_normal((2, 2000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b = 0.9 * a + np.sqrt(0.19) * b / np.linalg.norm(b, axis=1)[:, None]
    shared = [bool({*x} & {*y}) for x, y in zip(*(lattice.cells(u, 8, 8, 3.0, 11).tolist() for u in (a, b)), strict=True)]
    assert np.mean(shared) >= 0.9


def test_empty_tables(spark, no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert passages.remove_repeated_passages(no_docs).count() == 0
    assert lattice.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
