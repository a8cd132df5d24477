"""Token counts of texts by a SentencePiece model, without merging common words.

Where no piece of a byte-pair model runs on from a word into the spaces behind it, words
are encoded independently. The strings of the vocabulary that are one token on their own
are found before any text is read, by encoding them. Words among them are then only
counted, and the library merges what is left."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwire.llm.sentencepiece_codec import BPE, MARK, read_model

#: A word with the spaces in front of it, or the spaces at the end of a text.
WORD = re.compile(r" *[^ ]+| +")


def words_are_independent(model) -> bool:
    """Whether the tokens of a text are those of its words, each with the spaces before it."""
    rules = model.normalizer_spec
    return (
        model.trainer_spec.model_type == BPE and rules.add_dummy_prefix and rules.escape_whitespaces
        and not (rules.precompiled_charsmap or rules.remove_extra_whitespaces or model.trainer_spec.treat_whitespace_as_suffix)
        and not any(MARK in p.piece.lstrip(MARK) for p in model.pieces)
    )


class Counts(dict):
    """Tokens of words: 1 for those that are one token on their own, which is found out
    beforehand, and what the library gives for others. The latter are kept while there are
    fewer than ``most`` of them, as texts use many words again."""

    def __init__(self, encode: Callable, pieces: list[str], most: int = 500_000):
        strings = [p.replace(MARK, " ") for p in pieces if p.startswith(MARK) and p != MARK]
        # The library puts a space before each text, so a word is given to it without its first one.
        single = [s for s, ids in zip(strings, encode([s[1:] for s in strings]), strict=True) if len(ids) == 1]
        self.encode, self.single, self.most = encode, dict.fromkeys(single, 1) | {" ": 1 if MARK in pieces else len(MARK.encode())}, most
        super().__init__(self.single)

    def __missing__(self, word: str) -> int:
        count = len(self.encode(word[1:]))
        if len(self) >= self.most + len(self.single):
            self.clear()
            self.update(self.single)
        if len(word) < 64:
            self[word] = count
        return count


@cache
def counter(path: str) -> Callable[[str], int]:
    """The token counter of a ``.model`` file, one for each worker."""
    from sentencepiece import SentencePieceProcessor

    encode, model = SentencePieceProcessor(model_file=path).encode, read_model(path)
    if not words_are_independent(model):
        return lambda text: len(encode(text))
    counts = Counts(encode, [p.piece for p in model.pieces])
    return lambda text: sum(map(counts.__getitem__, WORD.findall(" " + text.replace(MARK, " ")))) if text else 0


def n_tokens(text: Column | str, model: str) -> Column:
    """The number of tokens of a text column; null and empty texts have none. Strings of
    special tokens inside a text are ordinary text. ``model`` is the path of a ``.model``
    file on every executor."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        count = counter(model)
        return pa.array([count(t.as_py() or "") for t in texts], pa.int64())

    return of(text)


def count_tokens(documents: DataFrame, model: str, limit: int = 4096, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row: the length of its text in
    UTF-8 and in tokens, and whether it has more than ``limit`` tokens. Null texts are empty."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    counted = documents.select(F.col(doc_id).alias("doc_id"), size.alias("n_bytes"), n_tokens(text, model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
