"""Toxicity, mixing, tokens and page text."""

from __future__ import annotations

import os
import tempfile
from random import Random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlake.llm import layouts, main_text, mixing, pieces, queries, reference_sql, token_files, toxicity, wordpiece


def test_toxicity_on_held_out_documents(spark, data_root_dir):
    folder = os.path.join(data_root_dir, "sf0.1")
    scored = queries.toxicity_scores(spark, folder).join(queries.read(spark, folder, "labels"), "doc_id").where("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.01 * counts[0, 0]


def test_folding_and_exceptions():
    """The insult is an invented word."""
    model = toxicity.ToxicityModel({" glorp": 5.0}, frozenset({" glorp lake "}))
    found = [len(toxicity.hits(model.automaton(), toxicity.fold(text))) for text in (
        "you GLORP!", "gl0rp", "glоrp", "g​lorp", "Glorp Lake is calm", "glorps near Glorp Lake", "", None)]
    assert found == [1, 1, 1, 1, 0, 1, 0, 0]


def test_exceptions_cover_single_hits_only():
    """Against a look at every pair of hit and phrase; the words are invented."""
    model = toxicity.ToxicityModel({" glorp": 5.0, " mip": 2.0}, frozenset({" glorp lake ", " old glorp ", " mip glorp lake ", " lake mip "}))
    random, automaton = Random(8), model.automaton()
    for _ in range(300):
        folded = toxicity.fold(" ".join(random.choices(["glorp", "mip", "lake", "old", "glorpy"], k=random.randint(0, 12))))
        found = [(end - length + 1, end, weight) for end, (weight, length) in automaton.iter(folded)]
        excused = [(a, b) for a, b, weight in found if not weight]
        assert toxicity.hits(automaton, folded) == [
            hit for hit in found if hit[2] and not any(a <= hit[0] and hit[1] <= b for a, b in excused)]


def test_long_texts_and_an_older_score(docs, corpus):
    """Two megabytes of hits and exceptions take seconds; a score column from before is replaced."""
    model = toxicity.ToxicityModel({" glorp": 5.0}, frozenset({" glorp lake "}))
    assert len(toxicity.hits(model.automaton(), toxicity.fold("glorp lake glorp day " * 100_000))) == 100_000
    scored = toxicity.with_scores(docs.withColumn("score", F.lit("old")), model)
    assert scored.columns == [*docs.columns, "score"] and scored.where("score < 0.3").count() == len(corpus)


def test_toxicity_without_labels(spark, docs, no_docs):
    model = toxicity.fit(docs, spark.createDataFrame([(3, None)], "doc_id bigint, toxic int"))
    assert toxicity.drop_toxic(docs, model).count() == docs.count()
    assert toxicity.with_scores(no_docs, model).count() == 0


def test_shortage_goes_to_siblings_before_ancestors():
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 100, ("b", "y"): 100}
    got = mixing.allocate(160, supply, {})
    assert got == {("a", "x"): 10, ("a", "y"): 70, ("b", "x"): 40, ("b", "y"): 40}
    assert mixing.allocate(300, supply, {}) == pytest.approx({("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 95, ("b", "y"): 95})


def test_mix_meets_its_budget(spark, no_docs):
    rows = [(i, "w " * (1 + i % 9), None if i % 50 == 0 else "big" if i % 3 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix(docs, {"source": F.col("source")}, {("small",): 3.0}, 0.9, max_epochs=3, seed=1)
    assert mixed.count() == len(rows)
    used = {r.source: r.used for r in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("n_tokens")).alias("used")).collect()}
    total = sum(1 + i % 9 for i in range(3000))
    supply = {"unknown": 3 * sum(1 + i % 9 for i in range(0, 3000, 50))}
    assert used["unknown"] == supply["unknown"]
    assert used["small"] == pytest.approx(0.75 * (0.9 * total - used["unknown"]), abs=10)
    assert sum(used.values()) == pytest.approx(0.9 * total, abs=20)
    assert mixing.mix(no_docs, {"source": F.lit("x")}, {}, 0.5).count() == 0


def test_mix_of_any_size_and_level_names(spark, monkeypatch):
    """Levels may be called like helper columns; many leaves are joined without a broadcast."""
    rows = [(i, "w " * (1 + i % 9), f"s{i % 7}") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    levels = {"bucket": F.lit("all"), "epochs": F.col("source")}
    few = mixing.mix(docs, levels, {}, 0.5, seed=2)
    monkeypatch.setattr(mixing, "BROADCAST_LEAVES", 0)
    many = mixing.mix(docs, levels, {}, 0.5, seed=2)
    assert few.columns == ["doc_id", "bucket", "epochs", "n_tokens", "copies"]
    assert sorted(few.collect()) == sorted(many.collect())
    with pytest.raises(ValueError, match="copies"):
        mixing.mix(docs, {"copies": F.col("source")}, {}, 0.5)
    kept = mixing.keep_mixed(docs, few)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in few.collect() if r.copies}


def test_piece_ids_match_the_library(docs, corpus, no_docs, tokenizer_file):
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {row.doc_id: row for row in pieces.encode_pieces(docs, model).collect()}
    assert {i: row.piece_ids for i, row in got.items()} == {i: library.encode(text or "") for i, text in corpus}
    assert all(row.lossless for row in got.values())
    assert pieces.encode_pieces(no_docs, model).count() == 0
    random, transducer = Random(4), pieces.PieceTransducer(model)
    parts = ["a", "e", "th", "ing", " ", "  ", "\n", "é", "1", "..", "漢", "😀", "\t", "=", "--", "▁", "<s>", "aa"]
    for _ in range(3000):
        text = "".join(random.choices(parts, k=random.randint(0, 25)))
        assert transducer.encode(text) == library.encode(text)


def test_unigram_paths_cost_no_more_than_the_library_s():
    """A small model of made-up pieces with scores; equal costs may be reached by other pieces."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    random, proto = Random(9), ModelProto()
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = 1, False
    proto.normalizer_spec.name, proto.normalizer_spec.precompiled_charsmap = "identity", b""
    kind = ModelProto.SentencePiece
    for piece, type_ in (("<unk>", kind.UNKNOWN), ("<s>", kind.CONTROL), ("</s>", kind.CONTROL)):
        proto.pieces.add(piece=piece, score=0, type=type_)
    names = {"".join(random.choices("abcd▁", k=random.randint(1, 4))) for _ in range(150)} | set("abcd▁")
    scores = {name: -random.uniform(1, 9) for name in sorted(names)}
    for name, score in scores.items():
        proto.pieces.add(piece=name, score=score, type=kind.NORMAL)
    model = proto.SerializeToString()
    library, transducer = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceTransducer(model)
    for _ in range(600):
        text = "".join(random.choices("abcd ", k=random.randint(0, 30)))
        got, want = transducer.encode(text), library.encode(text)
        assert transducer.decode(got) == library.decode(want)
        assert sum(map(library.get_score, got)) == pytest.approx(sum(map(library.get_score, want)), abs=1e-3)


def test_packing_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    for size in range(len(values) + 1):
        assert np.array_equal(token_files.unpack(*token_files.pack(values[:size]), size), values[:size])


def test_token_files_round_trip(spark, docs, corpus, no_docs, tokenizer_file):
    tokenizer, folder = tokenizer_file("word_bpe_49k.json").decode(), tempfile.mkdtemp()
    token_files.write_token_files(docs, tokenizer, 1, f"{folder}/ids")
    got = {row.doc_id: row for row in token_files.read_token_files(spark, f"{folder}/ids").collect()}
    library, start = Tokenizer.from_str(tokenizer), 0
    for doc_id, text in corpus:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(got[doc_id].token_ids, "<u4").tolist() == ids
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        start += len(ids)
    token_files.write_token_files(no_docs, tokenizer, 1, f"{folder}/none")
    assert token_files.read_token_files(spark, f"{folder}/none").count() == 0


def test_token_counts_equal_greedy_matching(docs, corpus, tokenizer_file):
    vocabulary = set(wordpiece.model_pieces(tokenizer_file("piece_bpe_32k.model")))

    def greedy(word: str) -> int:
        rest, count = "▁" + word, 0
        while rest:
            size = next((n for n in range(len(rest), 0, -1) if rest[:n] in vocabulary), 0)
            if not size:
                return -1
            rest, count = rest[size:], count + 1
        return count

    got = {r.doc_id: (r.n_words, r.n_tokens, r.n_unknown)
           for r in wordpiece.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).collect()}
    for doc_id, text in corpus:
        counts = [greedy(word) for word in (text or "").split()]
        assert got[doc_id] == (len(counts), sum(map(abs, counts)), counts.count(-1))


def test_main_text_of_unseen_layouts():
    trees, right = main_text.fit(), 0
    for html in layouts.pages(100, seed=77):
        tree = main_text.PageTree(html)
        right += main_text.extract(html, trees).split("\n\n") == [text for node, text, _ in tree.texts if tree.marked[node]]
    assert right >= 95


def test_odd_pages(spark):
    pages = [None, "", "plain", "<article><p>Cut &amp; off<p>here &lt;b", "<head><title>t</title><body><main>One <b>two</b>\n three<br>four</main>",
             "<article><script>var x='<p>';</script><p>a</p><nav>menu</nav><p>b</p></article>"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id bigint, html string").withColumn("url", F.lit(None).cast("string"))
    got = {row.page_id: row.text for row in main_text.extract_main_text(rows).collect()}
    assert got[0] == got[1] == "" and got[4] == "One two three four" and got[5] == "a\n\nb"
    assert got[3].startswith("Cut & off\n\nhere")


@pytest.mark.parametrize(("query", "sql"), [(queries.exact_duplicates, reference_sql.EXACT_DUPLICATES_SQL),
                                            (queries.filter_interactions, reference_sql.FILTER_INTERACTIONS_SQL)])
def test_queries_match_reference_sql(spark, data_root_dir, query, sql):
    duckdb = pytest.importorskip("duckdb")
    folder = os.path.join(data_root_dir, "sf0.01")
    with duckdb.connect() as db:
        for name in ("documents", "labels"):
            db.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        want = db.execute(sql).fetchall()
    assert sorted(map(tuple, query(spark, folder).collect())) == sorted(want)


@pytest.mark.parametrize("broken", [
    "<div><b></section>x", "<svg></b>", "<a ", "<p class='", "<![CDATA[>", "<![other]>", "<![", "<!--", "<!-- >", "</", "&#", "<"])
def test_long_broken_markup_is_read_in_seconds(broken):
    """Made-up pages of two megabytes that never close what they open."""
    page = "<article><p>Some words.</p></article>" + broken * (2_000_000 // len(broken))
    assert main_text.PageTree(page).texts[0][1] == "Some words."


def test_choice_of_nodes_is_the_best_consistent_one():
    """Against all choices of nodes in small random trees."""
    random = Random(6)
    for _ in range(60):
        tree, size = main_text.PageTree(""), random.randint(2, 8)
        tree.parent = [-1, *(random.randrange(node) for node in range(1, size))]
        tree.texts = [(node, str(node), 0) for node in range(size)]
        odds = np.array([random.uniform(-2, 2) for _ in range(size)])
        choices = [{node for node in range(size) if bits >> node & 1} for bits in range(1 << size)]
        whole = [c for c in choices if all(node == 0 or tree.parent[node] in c for node in c)]
        best = max(whole, key=lambda c: sum(odds[node] for node in c))
        assert tree.main_text(odds) == "\n\n".join(map(str, sorted(best)))
