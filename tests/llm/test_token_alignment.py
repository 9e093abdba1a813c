"""Aligned tokens against a plain version that encodes whole texts, on small rows made up for the test."""

import hashlib
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from credere.llm.token_alignment import align_tokenizers
from credere.llm.tokens import vocabulary_file
from tests.llm import plain


def byte_bpe(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    found = tokenizer.encode(f" {text}", add_special_tokens=False)
    return [(i, bytes(value[c] for c in t)) for i, t in zip(found.ids, found.tokens, strict=True)]


def piece_bpe(text):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [(i, model.id_to_piece(i)) for i in model.encode(text)]
    return [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]


def made_up_texts() -> list[tuple]:
    rng = random.Random(4)
    words = "The quick brown naïveté déjà-vu don't we'll 's 3.14 2024 <s> </s> <|endoftext|> <0x41> 漢字 😀 Straße x1b 　 \xa0 \x85 é ( ) ,".split(" ")
    gaps = [" ", " ", " ", " ", "  ", "\n", "\n\n ", "\t", " \r\n", " ", " \xa0"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += [" ", "  ", "   lead", "trail ", "trail  ", " \n x", "\x00 a", "a▁b c", "▁", "ﬁ x", "", None, "same", "same", "x" * 3000, "the " * 2000, "\n" * 50, "a \x1c b \x1f c"]
    return [(k if k % 9 else None, t, 0, "clash") for k, t in enumerate(texts)]


@pytest.mark.parametrize("fan_in, links", [(256, 3_000_000), (2, 500)])
def test_aligned_tokens_match_whole_texts(spark, fan_in, links):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, run int, part string").repartition(5)
    files = [vocabulary_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = align_tokenizers(docs, *files, fan_in=fan_in, run_links=links).collect()
    wanted = plain.aligned_tokens([r[:2] for r in rows], byte_bpe, piece_bpe)
    wanted = [(*w[:-1], hashlib.sha256(w[-1].encode()).hexdigest() if w[1] else "") for w in wanted]
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
    assert align_tokenizers(docs.limit(0), *files).count() == 0
