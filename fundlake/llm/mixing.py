"""Mixing of sources to target weights by budgets on a domain, language and source tree."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.common import table

BUCKET_BITS = 12  # a leaf's documents are totalled in 4,096 buckets of their shuffled order
BROADCAST_LEAVES = 100_000  # tables of a row per leaf are broadcast up to so many leaves
UNKNOWN = "unknown"
Path = tuple[str, ...]


def share(budget: float, supply: Mapping[Path, float], weights: Mapping[Path, float]) -> dict[Path, float]:
    """Split ``budget`` among the children of one node by weight, none above its supply.

    What a child can't fill goes to its siblings in proportion to their weights.
    """
    given, left, open_ = dict.fromkeys(supply, 0.0), min(budget, sum(supply.values())), set(supply)
    while open_ and left > 0:
        total = sum(weights.get(child, 1.0) for child in open_)
        if total <= 0:
            break
        short = {c for c in open_ if given[c] + left * weights.get(c, 1.0) / total >= supply[c]}
        if not short:
            for child in open_:
                given[child] += left * weights.get(child, 1.0) / total
            break
        for child in short:
            left -= supply[child] - given[child]
            given[child] = supply[child]
        open_ -= short
    return given


def allocate(budget: float, supply: Mapping[Path, float], weights: Mapping[Path, float]) -> dict[Path, float]:
    """Budget of every leaf, from the root down.

    A node never gets more than its leaves can supply, so a shortage is first made up by
    siblings under the same parent, and only what they all lack goes to the parent's siblings.
    """
    depth = max(map(len, supply), default=0)
    totals: dict[Path, float] = {}
    for leaf, tokens in supply.items():
        for level in range(depth + 1):
            totals[leaf[:level]] = totals.get(leaf[:level], 0.0) + tokens
    budgets = {(): min(budget, totals.get((), 0.0))}
    for level in range(depth):
        for node in [n for n in budgets if len(n) == level]:
            budgets |= share(budgets[node], {c: t for c, t in totals.items() if c[:-1] == node and c}, weights)
    return {leaf: budgets[leaf] for leaf in supply}


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[Path, float], budget_share: float,
        max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """How often each document goes into a mix of sources with target weights.

    ``levels`` names the tree's levels from the root down, such as domain, language and
    source, with the column each is read from; ``weights`` gives a node's weight among its
    siblings by path, 1 where it has none.  The budget is ``budget_share`` of all tokens
    (words parted by white space), and a leaf may be read up to ``max_epochs`` times.  Each
    epoch shuffles a leaf by a seeded hash; the last one is cut where the budget ends.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, the levels, n_tokens and
    copies (0: left out).  Null levels form a leaf named "unknown"; texts without words
    have no tokens and come with the part of the order they fall in.  The driver holds one number per leaf; a leaf with
    a third of all rows is totalled in buckets and only the bucket at the cut is sorted.
    Levels may have any name but those of the other result columns.  Rows that repeat an id
    count one by one.
    """
    if taken := {"doc_id", "n_tokens", "copies"} & {name.lower() for name in levels}:
        raise ValueError(f"levels named like result columns: {sorted(taken)}")
    names = [f"level_{i}" for i in range(len(levels))]
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != ""))
    facts = table(docs.select("doc_id", *(F.coalesce(c.cast("string"), F.lit(UNKNOWN)).alias(n) for n, c in zip(names, levels.values(), strict=True)),
                              words.cast("bigint").alias("n_tokens")), "mix")
    tokens = {tuple(row[:-1]): row[-1] for row in facts.groupBy(names).agg(F.sum("n_tokens")).collect()}
    budgets = allocate(budget_share * sum(tokens.values()), {k: v * max_epochs for k, v in tokens.items()}, weights)
    plan = [(*leaf, int(budgets[leaf] // total) if total else 0, int(budgets[leaf] % total) if total else 0)
            for leaf, total in tokens.items()]
    leaves = docs.sparkSession.createDataFrame(plan, ", ".join(f"{n} string" for n in names) + ", epochs int, rest bigint")
    small = F.broadcast if len(plan) <= BROADCAST_LEAVES else lambda side: side
    return _cut(facts, leaves, names, seed, small).withColumnsRenamed(dict(zip(names, levels, strict=True)))


def _cut(facts: DataFrame, leaves: DataFrame, names: Sequence[str], seed: int, small: Callable) -> DataFrame:
    """Count whole epochs, and one more for documents before the point where the rest is used up.

    ``small`` marks tables of a row per leaf for broadcasting if there are few leaves.
    """
    order = F.xxhash64(F.lit(seed), "epochs", "doc_id")
    placed = (facts.join(small(leaves), list(names)).withColumn("place", order)
              .withColumn("bucket", F.shiftrightunsigned("place", 64 - BUCKET_BITS)))
    running = Window.partitionBy(*names).orderBy("bucket")
    totals = placed.groupBy(*names, "bucket", "rest").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(running) - F.col("size")
    cuts = (totals.withColumn("before", before).where("before + size > rest")
            .groupBy(*names).agg(F.min(F.struct("bucket", "before")).alias("cut")))
    marked = placed.join(small(cuts), list(names), "left")
    inside = Window.partitionBy(*names).orderBy(F.col("place"), "doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    at_cut = marked.where("bucket = cut.bucket").withColumn(
        "more", (F.col("cut.before") + F.sum("n_tokens").over(inside) <= F.col("rest")).cast("int"))
    others = marked.where("cut IS NULL OR bucket <> cut.bucket").withColumn(
        "more", F.when((F.col("rest") > 0) & F.coalesce(F.col("bucket") < F.col("cut.bucket"), F.lit(True)), 1).otherwise(0))
    return at_cut.unionByName(others).select("doc_id", *names, "n_tokens", (F.col("epochs") + F.col("more")).alias("copies"))


def keep_mixed(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents of ``docs`` that ``mixed`` has at least once, each once, all columns as they are.

    Rows that repeat an id stay together.
    """
    return docs.join(mixed.where("copies > 0").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
