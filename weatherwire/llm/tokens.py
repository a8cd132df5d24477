"""Token ids by the vocabulary of a byte-level ``tokenizer.json``."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

#: How the vocabulary's pre-tokenizer splits a text.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in such a vocabulary: itself if it shows, else one from U+0100 on."""
    shown = [b for b in range(256) if chr(b).isprintable() and b != ord(" ")]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def byte_bpe(path: str) -> Callable[[str], list[int]]:
    """The encoder of a file, one for each worker, without tokens put around a text.

    The ids are those of the ``tokenizers`` library. The merges run in ``tiktoken``, which
    is several times as fast on the same vocabulary; texts that hold one of the special
    tokens go to ``tokenizers`` itself."""
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    tokenizer, of = Tokenizer.from_file(path), byte_characters()
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ranks = {bytes(map(of.__getitem__, token)): i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
    fast = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids if any(s in text for s in special) else fast(text)

    return encode
