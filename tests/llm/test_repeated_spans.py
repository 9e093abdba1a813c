"""Removal of repeated word sequences against a plain version, on small rows made up for the test."""

import random

import pytest

from credere.llm import repeated_spans
from credere.llm.repeated_spans import remove_repeated_spans
from tests.llm import plain

COLUMNS = "doc_id long, text string, document string, keys int, n_words string"


def made_up_texts() -> list[tuple]:
    """Few words in random order, so that short runs recur, with passages, copies, loops and odd texts."""
    rng = random.Random(11)
    prose = lambda n, words="abcdefghij": rng.choice([" ", "\n", " \t "]).join(rng.choice(words) for _ in range(n))
    passages = [prose(n) for n in (12, 13, 14, 40, 90)]
    texts = [prose(rng.randint(1, 60), "ab") for _ in range(12)] + [prose(rng.randint(10, 80)) for _ in range(20)]
    for passage in passages:
        texts += [f"{prose(rng.randint(0, 9))} {passage} {prose(rng.randint(0, 9))}" for _ in range(6)]
        half = passage.split()[: len(passage.split()) // 2]
        texts += [f"{passage} {passage} {passage}", " ".join([*half, "é", *half[::-1]]), passage]
    texts += ["a " * 400, "a " * 30, "a b " * 300, None, "", " \n ", "x", "漢字 ß " * 9, texts[15], texts[16], texts[16], prose(6000)]
    rng.shuffle(texts)
    return [(k * 2 - 50, t, "clash", k, None) for k, t in enumerate(texts)]


@pytest.mark.parametrize("broadcast, window", [(1_000_000, 13), (0, 13), (1_000_000, 3)])
def test_repeated_spans_match_brute_force(spark, monkeypatch, broadcast, window):
    monkeypatch.setattr(repeated_spans, "BROADCAST_ROWS", broadcast)
    monkeypatch.setattr(repeated_spans, "BROADCAST_KEYS", broadcast)
    rows = made_up_texts()
    found = remove_repeated_spans(spark.createDataFrame(rows, COLUMNS).repartition(3), window).collect()
    assert sorted(map(tuple, found)) == sorted(plain.text_without_repeated_spans([r[:2] for r in rows], window))


def test_texts_with_one_id_or_none_are_documents_of_their_own(spark):
    long_, other = (" ".join(f"{c}{k}" for k in range(40)) for c in "ab")
    rows = [(1, long_), (1, long_), (None, long_), (None, other), (None, "few words"), (2, "few words"), (None, None), (3, f"x {long_}")]
    found = remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    wanted = [(1, 40, 0, long_), (1, 40, 0, long_), (None, 40, 40, ""), (None, 40, 0, other), (None, 2, 0, "few words"), (2, 2, 0, "few words"), (None, 0, 0, ""), (3, 41, 40, "x")]
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_an_empty_table_gives_an_empty_result(spark):
    assert remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
