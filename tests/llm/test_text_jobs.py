"""The text operators against plain single-machine versions, on small rows made up for the test."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from credere.llm import mixing
from credere.llm.language_id import predict_languages, rejection_score, train_network
from credere.llm.line_dedup import drop_repeated_lines
from credere.llm.mixing import mix_sources, mixed_documents
from credere.llm.near_duplicates import near_duplicate_groups
from credere.llm.packing import pack_sequences
from credere.llm.repeated_passages import remove_repeated_passages
from credere.llm.text_quality import judge_texts
from credere.llm.tokens import vocabulary_file
from credere.llm.top_k import top_scores, whole_vectors
from credere.llm.url_filter import url_verdicts
from credere.llm.web_archive import archive_round_trip
from tests.llm import plain

DOCS = "doc_id long, text string, lang string, source string, ones int, row string, position int"


def made_up_texts() -> list[tuple]:
    """Random words with exact and near copies, a line and a passage in many texts, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() + ("\n" if rng.random() < 0.1 else "") for _ in range(n))
    passage, line = prose(60), "A line that  many documents hold"
    texts = [prose(rng.randint(1, 150)) for _ in range(30)]
    for k in range(12):
        words = texts[k].split(" ")
        words[rng.randrange(len(words))] = word()
        texts += [texts[k], " ".join(words), f"{prose(8)} {passage} {prose(5)}", f"{line} \n{prose(9)}\n{line.upper()}"]
    texts += [None, "", " \t\n", "x", "ab ab ab ab", "abc" * 200, "=" * 300, "Ünï 漢字 😀 " * 30, prose(4000), "\n\n\r\n"]
    rows = [(k * 3 + 1, t, ("aa", "bb", None)[k % 3], ("s1", "s2", "ß", None)[k % 4], k, "clash", 0) for k, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, rows[0], (None, "a text without id that has some words", None, None, 0, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def same(found, wanted):
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, wanted), key=str)


def test_lines_held_earlier_are_dropped(docs, rows):
    out = drop_repeated_lines(docs)
    assert set(docs.columns) < set(out.columns)
    same(out.select("doc_id", "n_lines", "n_dropped", "text").collect(), plain.kept_lines([r[:2] for r in rows]))


def test_lines_of_many_rows_without_id(spark):
    rows = [(None if k % 3 == 0 else k, f"a line of its own {k}\nshared by pairs {k // 2}") for k in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    same(drop_repeated_lines(table).select("doc_id", "n_lines", "n_dropped", "text").collect(), plain.kept_lines(rows))


def test_near_duplicates_match_brute_force(docs, rows):
    found = near_duplicate_groups(docs, n=2)
    wanted = [(d, n, None if c == 2**63 - 1 else c) for d, n, c in plain.near_components([r[:2] for r in rows])]
    same(found.select("doc_id", "n_shingles", "component_id").collect(), wanted)
    assert found.where("kept").select("doc_id").distinct().count() == len({c for _, _, c in wanted})


@pytest.mark.parametrize("bucket", [12_000, 40])
def test_repeated_passages_match_brute_force(docs, rows, bucket):
    found = remove_repeated_passages(docs, bucket_pieces=bucket).collect()
    unique = {r[0]: r[:2] for r in rows}
    wanted = {d: rest for d, *rest in plain.text_without_repeats(list(unique.values()))}
    assert len(found) == len(rows)
    for d, *rest in found:
        assert [*rest[:3], bytes(rest[3])] == wanted[d]


def test_passages_of_different_texts_without_an_id_of_their_own(spark):
    """Made-up texts: a long one with a copy without id, and others that share an id or have none."""
    rng = random.Random(8)
    long_, short, other, last = ("".join(rng.choices("abcdefgh ", k=n)) for n in (5000, 200, 300, 400))
    rows = [(1, long_), (None, long_), (None, short), (None, other + long_[:150]), (2, other), (2, last), (2, last)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    wanted = [(1, 5000, 0, long_), (None, 5000, 5000, ""), (None, 200, 0, short), (None, 450, 450, ""), (2, 300, 0, other), (2, 400, 0, last), (2, 400, 0, last)]
    same([(r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"]).decode()) for r in found], wanted)


def test_mix_meets_targets_and_limits(docs, rows):
    """Points fall a few slots beside a source's share, so its words may miss the target by as many blocks."""
    mix = mix_sources(docs, block_words=8).toPandas()
    size, target = plain.targets([(r[3], r[1]) for r in rows])
    for source, of in mix.groupby(mix["source"].fillna("none")):
        name = None if source == "none" else source
        assert of["source_size"].iloc[0] == size[name] == of["size"].sum()
        assert of["target"].iloc[0] == pytest.approx(target[name])
        assert of["taken"].sum() == pytest.approx(target[name], abs=3 * 8)
    assert (mix["taken"] <= 3 * mix["size"]).all()
    again = mix_sources(docs.repartition(5), block_words=8).toPandas()
    order = ["doc_id", "taken"]
    assert mix.sort_values(order)[order].reset_index(drop=True).equals(again.sort_values(order)[order].reset_index(drop=True))


def test_points_of_the_schedule_decide_the_mix(spark, docs, monkeypatch):
    """With one word a block, the slots of a source are its words, so the points can be counted by hand."""
    table = spark.createDataFrame([(k, "w " * 40, "ab"[k % 2]) for k in range(10)], "doc_id long, text string, source string")
    found = {r["source"]: r["n"] for r in mix_sources(table, (5, 2), block_words=1).groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    low = round(400 * 5 / 7) / 400
    points = [(k + 1) * mixing.GOLDEN % 1 for k in range(400)]
    assert found == {"a": sum(p < low for p in points), "b": sum(p >= low for p in points)}
    before = mix_sources(docs).agg(F.sum(F.hash("doc_id", "taken"))).first()
    monkeypatch.setattr(mixing, "GOLDEN", 0.0137)
    assert mix_sources(docs).agg(F.sum(F.hash("doc_id", "taken"))).first() != before


def test_mixed_documents_follow_the_schedule(spark):
    """Repeats of a document lie apart, and sources alternate."""
    table = spark.createDataFrame([(k, f"{k} " * 40, "ab"[k % 5 == 0]) for k in range(50)], "doc_id long, text string, source string")
    mixed = [(r["doc_id"], r["source"]) for r in mixed_documents(table, (1, 1)).collect()]
    assert mixed_documents(table).columns == table.columns
    assert all(a[0] != b[0] for a, b in itertools.pairwise(mixed))
    assert sum(a[1] != b[1] for a, b in itertools.pairwise(mixed)) > len(mixed) / 3


def test_packed_pieces_give_back_all_ids(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_sequences(docs, vocabulary_file("word_bpe_49k.json"), length=64).orderBy("sequence_id", "offset").collect()
    stream = [x for p in pieces for x in np.frombuffer(p["ids"], "<u4").tolist()]
    texts = {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in rows}
    assert [p["sequence_id"] * 64 + p["offset"] for p in pieces] == np.cumsum([0, *[p["length"] for p in pieces]])[:-1].tolist()
    at = 0
    for p in pieces:
        assert stream[at : at + p["length"]] == texts[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        at += p["length"]
    assert at == sum(len(texts[r[0]]) for r in rows)


def test_quality_measures_match_plain_counts(docs, rows):
    judged = judge_texts(docs, vocabulary_file("piece_bpe_32k.model"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    same(judged.select(columns).collect(), [(r[0], *plain.base_quality(r[1])) for r in rows])
    assert judged.where("base_failed AND kept").count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    """The two made-up languages differ in their letters' order only."""
    rng = random.Random(5)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(rng.randint(5, 200)))
    rows = [(k, text(("ab", "cd") if k % 2 else ("ba", "dc")), "xx" if k % 2 else "yy") for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = predict_languages(table.where("doc_id >= 300"), train_network(table.where("doc_id < 300")))
    assert found.where("lang = lang_pred").count() >= 95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?")], "doc_id long, text string")
    assert {r["lang_pred"] for r in predict_languages(odd, train_network(table)).collect()} == {"und"}


def test_rejection_score_heeds_every_held_out_text(spark):
    """Made-up texts: 8,000 clear ones, and one whose other half is in the other language's letters."""
    network = train_network(spark.createDataFrame([(k, "ab cd " * 30 if k % 2 else "xy zw " * 30, "pq"[k % 2]) for k in range(200)], "doc_id long, text string, lang string"))
    clear = spark.range(8000).selectExpr("id AS doc_id", "repeat('ab cd ', 30) AS text", "'q' AS lang")
    mixed = spark.createDataFrame([(k, "ab cd " * 43 + "xy zw " * n, "q") for k, n in enumerate((20, 30, 40), 8000)], clear.schema)
    scores = [r["score"] for r in predict_languages(mixed, network).where("lang_pred = lang").collect()]
    assert scores
    assert rejection_score(clear.union(mixed), network) == min(scores) / 2


def test_top_scores_match_sorting(spark):
    rng = np.random.default_rng(2)
    vectors = [(k, rng.integers(-2, 3, 4).tolist()) for k in range(300)]
    table = spark.createDataFrame([(k, [x / 256 for x in v]) for k, v in vectors] + [(900, None), (950, [float("nan")] * 4), (1000, []), (1050, [1.0]), (1051, [1.0] * 5)], "vec_id long, embedding array<double>")
    found = top_scores(whole_vectors(table), F.col("vec_id") % 50 == 0)
    wanted = []
    for q, v in vectors[::50]:
        best = sorted((-int(np.dot(v, w)), k) for k, w in vectors if k != q)[:5]
        wanted += [(q, n + 1, k, -s) for n, (s, k) in enumerate(best)]
    same(found.collect(), wanted)


@pytest.mark.parametrize("block", [25])
def test_top_scores_over_several_blocks(spark, block):
    rng = np.random.default_rng(4)
    vectors = [(k, rng.integers(-900, 900, 6).tolist()) for k in range(120)]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    found = top_scores(table, F.col("vec_id") % 40 == 0, block=block)
    wanted = []
    for q, v in vectors[::40]:
        best = sorted((-int(np.dot(v, w)), k) for k, w in vectors if k != q)[:5]
        wanted += [(q, n + 1, k, -s) for n, (s, k) in enumerate(best)]
    same(found.collect(), wanted)


PAGES = [
    (3, "http://a.com/x", "same"), (1, "https://B.Example.com/en/1?q#f", "same"), (7, None, None), (8, "no scheme", ""),
    (9, "http://www.example.com/en/\r\n", "a\r\n\r\nWARC/1.1\r\n\r\n"), (4, "http://x.net/es/", "é"), (5, "http://x.net", "é"), (None, "http://net/fr/a", "same"),
]


def test_archives_give_back_every_page(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds(F.lit(0)))
    history = archive_round_trip(pages).collect()
    same([(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in history], plain.captures(PAGES))
    assert {r["url"] for r in history} == {p[1] for p in PAGES}
    assert [r["url_key"] for r in history] == sorted(r["url_key"] for r in history)


def test_longest_url_rule_wins(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    pages = pages.withColumns({c: F.lit("clash") for c in ("best", "rule", "verdict", "host", "key", "block", "word0")})
    found = url_verdicts(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    same(found.select("page_id", "host", "path", "rule", "verdict").collect(), [(p[0], *plain.url_verdict(p[1], rules)) for p in PAGES])


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    for result in (drop_repeated_lines(none), near_duplicate_groups(none), remove_repeated_passages(none), mix_sources(none), pack_sequences(none, vocabulary_file("word_bpe_49k.json"))):
        assert result.count() == 0
