"""Token ids of whole texts by public vocabularies, encoding each distinct word once.

The vocabularies used here never join characters across white space, so a text's ids are those of
its words in turn. Words repeat a lot; a worker keeps the ids of the words it has seen.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd

from credere.llm.text_arrays import span_hashes, word_spans

#: Words that a worker remembers, some 100 MB.
REMEMBERED_WORDS = 600_000
#: Words that the ``tokenizers`` library gets as one text, which is faster than one by one.
JOINED_WORDS = 256


class WordEncoder:
    """Encodes texts word by word with ``encode``, which returns the ids of a list of words and their count for each word."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.known: dict[int, bytes] = {}

    def __call__(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) of the texts in ``raw``, and the text number of each id."""
        starts, ends, documents = word_spans(raw, offsets)
        which, hashes = pd.factorize(span_hashes(raw, starts, ends))
        first = np.zeros(len(hashes), np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        keys = hashes.tolist()
        new = [k for k, h in enumerate(keys) if h not in self.known]
        data = raw.tobytes()
        words = [data[starts[first[k]] : ends[first[k]]].decode() for k in new]
        if words:
            ids, counts = self.encode(words)
            content, ends = ids.astype(np.uint32).tobytes(), (np.cumsum(counts) * 4).tolist()
            self.known.update((keys[k], content[a:b]) for k, a, b in zip(new, [0, *ends], ends, strict=False))
        parts = [self.known[h] for h in keys]
        table = np.frombuffer(b"".join(parts), np.uint32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        begins = np.cumsum(sizes) - sizes
        lengths = sizes[which]
        shift = begins[which] - (np.cumsum(lengths) - lengths)
        return table[np.repeat(shift, lengths) + np.arange(lengths.sum())], np.repeat(documents, lengths)


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names.

    The driver reads it once and tasks get the content, so executors need no such folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(2)
def json_encoder(content: bytes) -> WordEncoder:
    """For a vocabulary in the JSON format of the ``tokenizers`` library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        groups = [words[k : k + JOINED_WORDS] for k in range(0, len(words), JOINED_WORDS)]
        ids, counts = [], []
        for group, found in zip(groups, tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ends = np.cumsum([len(word) + 1 for word in group])
            at = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
            ids.append(np.array(found.ids, np.int64))
            counts.append(np.bincount(np.searchsorted(ends, at, side="right"), minlength=len(group)))
        return np.concatenate(ids), np.concatenate(counts)

    return WordEncoder(encode)


@lru_cache(2)
def sentencepiece_encoder(content: bytes) -> tuple[WordEncoder, np.ndarray]:
    """For a SentencePiece model; also which ids stand for single bytes that no piece covers."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    is_byte = np.array([model.is_byte(k) for k in range(model.get_piece_size())])

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = model.encode(words, num_threads=1)
        return np.fromiter(chain.from_iterable(found), np.int64), np.fromiter(map(len, found), np.int64)

    return WordEncoder(encode), is_byte
