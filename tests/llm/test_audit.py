"""Filter interactions and periodic runs against brute force."""

from __future__ import annotations

import hashlib
from itertools import permutations
from random import Random

from pyspark.sql import functions as F

from fundlake.llm import filter_audit, periodic


def test_unions_and_differences():
    random = Random(3)
    for _ in range(500):
        lists = [sorted(random.sample(range(60), random.randint(0, 40))) for _ in range(random.randint(0, 5))]
        assert filter_audit.union(lists) == sorted(set().union(*lists))
        a, b = (sorted(random.sample(range(60), random.randint(0, 50))) for _ in range(2))
        assert filter_audit.difference(a, b) == sorted(set(a) - set(b))


def test_every_order_of_filters(spark):
    """Ids fall into several ranges; one id has two rows; a null source, null texts and unlabelled documents occur."""
    random, step = Random(1), filter_audit.RANGE_IDS // 10
    docs = [(i * step, random.choice(["a", "b", "ab", "", None, "abb"]), random.choice(["x", "x", "y", None]), i) for i in range(200)]
    docs.append((3 * step, "zz", docs[3][2], 0))
    labels = [(i * step, random.randint(0, 1), random.choice([0, 1, None])) for i in range(0, 200, 2)]
    text = F.coalesce("text", F.lit(""))
    table = spark.createDataFrame(docs, "doc_id bigint, text string, source string, before int")
    got = filter_audit.audit_filters(
        table, {"A": F.length("text") < 2, "B": text.contains("b")}, F.col("source"),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"), repeats="E", digest=text)
    fails = {}
    for doc_id, value, source, _ in docs:
        found = fails.setdefault((source or "", doc_id), set())
        found |= {"A"} if value is not None and len(value) < 2 else set()
        found |= {"B"} if "b" in (value or "") else set()
        found |= {"E"} if any(i < doc_id and (t or "") == (value or "") for i, t, *_ in docs) else set()
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    want, shares = {}, {}
    for part in {part for part, _ in fails}:
        for order in permutations("ABE"):
            left = {i for p, i in fails if p == part}
            for at, name in enumerate(order):
                failing = {i for p, i in fails if p == part and name in fails[p, i]}
                removed = left & failing
                left -= removed
                only = sum(fails[part, i] == {name} for i in failing)
                shares[part, name] = shares.get((part, name), 0) + len(removed)
                want[part, "".join(order), at + 1] = (len(left), len(removed), len(failing - removed), only,
                                                      len(removed & good), len(removed & toxic))
    rows = {(r.part, r.filter_order, r.step): r for r in got.collect()}
    assert {key: tuple(r[3:9]) for key, r in rows.items()} == want
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in rows.values())
    assert filter_audit.audit_filters(table.where("false"), {"A": F.length("text") < 2}, F.col("source"),
                                      spark.createDataFrame([], "doc_id bigint, quality int, toxic int"), "E", text).count() == 0


def all_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """Every period tried on every stretch, the smallest first."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                if at + period - start >= max(least, 3 * period):
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted(((a, b - a, period) for (a, b), period in found.items()), key=lambda run: (run[0], run[2]))


def test_periodic_runs(spark, docs, corpus, no_docs):
    """Made-up texts of repeated stretches, some cut short; documents of one task share words but no runs."""
    random, texts = Random(6), dict(corpus)
    for i in range(1000, 1300):
        words = []
        for _ in range(random.randint(0, 6)):
            part = [f"w{random.randrange(random.choice((1, 2, 6, 150)))}" for _ in range(random.randint(1, random.choice((2, 9, 40))))]
            words += (part * random.choice((1, 2, 3, 4, 9)))[:random.choice((None, -1, -2))]
        texts[i] = "\t".join(words)
    table = docs.unionByName(spark.createDataFrame([(i, texts[i], "x", 0) for i in range(1000, 1300)], docs.schema))
    rows = periodic.periodic_runs(table.coalesce(2)).collect()
    assert len(rows) == len(texts)
    total = 0
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        runs = all_runs(words, 24) if len(words) < 5000 else []
        assert [tuple(run) for run in row.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in gone)
        total += len(runs)
    assert total > 150
    assert periodic.periodic_runs(no_docs).count() == 0


def test_most_repetitive_run(spark):
    rows = [(1, [(0, 40, 10), (50, 28, 7), (90, 24, 8)]), (2, [])]
    found = spark.createDataFrame(rows, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>")
    first, second = periodic.with_digests(found.withColumn("collapsed", F.lit("a b"))).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (3, 0, 40, 10, 4000) and tuple(second)[1:6] == (0, None, None, None, None)
    assert first.runs_sha256 == hashlib.sha256(b"0,40,10\n50,28,7\n90,24,8\n").hexdigest()
    assert second.runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_long_periodic_text():
    """A text of 300,000 words that repeats a third of itself takes seconds."""
    random = Random(8)
    words = [b"%d" % random.randrange(5000) for _ in range(100_000)] * 3
    assert periodic._runs_of([words], 24) == [[(0, 300_000, 100_000)]]
    assert periodic._runs_of([[b"na"] * 200_000], 24) == [[(0, 200_000, 1)]]
