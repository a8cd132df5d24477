"""SentencePiece encoding and decoding on the ``tokenizers`` library.

The model file is a protobuf. Its normaliser, white-space marker, piece scores and byte
fallback are rebuilt as a ``tokenizers`` pipeline that encodes many texts on all
threads of a task (``spark.task.cpus``). The ``sentencepiece`` library encodes
every text too. Where it differs, its ids are taken and the text is marked."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: Characters that are encoded together, different words that are joined, and texts that the
#: model's own library encodes in one call.
TOGETHER, JOINED, COMPARED = 1_000_000, 512, 64
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2


def read_model(path: str):
    """The parsed protobuf of a ``.model`` file."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model


def merges(pieces: dict[str, float]) -> list[tuple[str, str]]:
    """Pairs of pieces that join into a third, best score first; of equal scores, the longest first part."""
    found = [
        (-score, -cut, piece[:cut], piece[cut:])
        for piece, score in pieces.items() for cut in range(1, len(piece)) if piece[:cut] in pieces and piece[cut:] in pieces
    ]
    return [(left, right) for *_, left, right in sorted(found)]


def build(model):
    """The ``tokenizers`` pipeline of a parsed model, for texts in which spaces are marked already."""
    from tokenizers import Regex, Tokenizer, models, normalizers

    trained, rules = model.trainer_spec, model.normalizer_spec
    unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
    if trained.model_type == UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in model.pieces], unk_id=unknown, byte_fallback=trained.byte_fallback)
    elif trained.model_type == BPE:
        vocabulary = {p.piece: i for i, p in enumerate(model.pieces)}
        pairs = merges({p.piece: p.score for p in model.pieces if p.type in (NORMAL, USER)})
        core = models.BPE(vocabulary, pairs, unk_token=model.pieces[unknown].piece, fuse_unk=True, byte_fallback=trained.byte_fallback)
    else:
        raise ValueError("the model is neither unigram nor byte-pair encoding")
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(f"{MARK}+"), MARK), normalizers.Replace(Regex(f"(?<=.){MARK}$"), "")]
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence(steps)
    return tokenizer


class Codec:
    """Encodes and decodes whole texts as the model's own library does."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        context = TaskContext.get()
        os.environ.setdefault("RAYON_NUM_THREADS", str(context.cpus() if context else os.cpu_count()))
        model = read_model(path)
        self.tokenizer, self.own = build(model), SentencePieceProcessor(model_file=path)
        # Words can be encoded apart if no piece runs on into the next one, and told apart if no text is lost.
        self.by_word = (
            model.trainer_spec.byte_fallback and not model.normalizer_spec.precompiled_charsmap and not model.normalizer_spec.remove_extra_whitespaces
            and not any(MARK in p.piece.lstrip(MARK) for p in model.pieces)
        )
        self.prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self.pieces = pa.array([
            bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else b"" if p.type == CONTROL else p.piece.replace(MARK, " ").encode() for p in model.pieces
        ], pa.large_binary())
        self.sizes = np.array([len(p) for p in self.pieces.to_pylist()])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        ids, agreed = self.checked(texts)
        if not all(agreed):
            raise ValueError("the rebuilt tokenizer and the sentencepiece library disagree on this model")
        return ids

    def checked(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """The ids of each text and whether both libraries give them. Where they differ, the
        ids are those of the model's own library. Equal texts are encoded once."""
        different, found, part, held = list(dict.fromkeys(texts)), {}, [], 0
        for number, text in enumerate(different, 1):
            part.append(text)
            held += len(text)
            if held > TOGETHER or number == len(different):
                found.update(zip(part, self._encode(part), strict=True))
                part, held = [], 0
        return [found[t][0] for t in texts], [found[t][1] for t in texts]

    def _encode(self, texts: list[str]) -> list[tuple[np.ndarray, bool]]:
        spaced = [(self.prefix + text).replace(MARK, " ") if text else "" for text in texts]
        ids = self._by_word(spaced) if self.by_word else [np.array(x, np.int32) for x in self._ids(spaced)]
        theirs = chain.from_iterable(self.own.encode(texts[i : i + COMPARED], num_threads=1) for i in range(0, len(texts), COMPARED))
        return [(x, True) if x.tolist() == y else (np.array(y, np.int32), False) for x, y in zip(ids, theirs, strict=True)]

    def _ids(self, texts: list[str]) -> Iterator[list[int]]:
        marked = [text.replace(" ", MARK) for text in texts]
        return (e.ids for e in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False))

    def _by_word(self, texts: list[str]) -> list[np.ndarray]:
        """Encodes each different word once, with the spaces before it. Words are joined for
        that, as many short texts take longer than a few long ones, and their ids are told
        apart by their bytes."""
        coded = [text.encode() for text in texts]
        text_ends = np.cumsum([0, *map(len, coded)])
        data = np.frombuffer(b"".join(coded), np.uint8)
        space = data == ord(" ")
        first = space & ~np.concatenate([[False], space])[:-1]
        first[text_ends[text_ends < len(data)]] = True
        at = np.flatnonzero(first)
        offsets = pa.py_buffer(np.append(at, len(data)))
        listed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
        used, (_, offsets, words) = listed.indices.to_numpy(), listed.dictionary.buffers()
        bounds, words = np.frombuffer(offsets, np.int64)[: len(listed.dictionary) + 1], np.frombuffer(words or b"", np.uint8)
        # Spaces at the end of a text would join the next word's, and so would a word without any in front.
        apart = np.flatnonzero(words[bounds[:-1]] != ord(" ")), np.flatnonzero(words[bounds[1:] - 1] == ord(" ")) + 1
        cuts = bounds[np.unique(np.concatenate([*apart, np.arange(0, len(bounds), JOINED), [len(bounds) - 1]]))]
        ids = np.fromiter(chain.from_iterable(self._ids([str(words[a:b], "utf-8") for a, b in pairwise(cuts)])), np.int32)
        starts = np.searchsorted(np.cumsum(self.sizes[ids]), bounds, side="right")
        lengths = np.diff(starts)[used]
        past = np.concatenate([[0], np.cumsum(lengths)])
        found = ids[np.arange(past[-1]) + np.repeat(starts[used] - past[:-1], lengths)]
        return np.split(found, past[np.searchsorted(at, text_ends[1:-1])])

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        joined = self.pieces.take(pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))
        offsets, data = np.frombuffer(joined.buffers()[1], np.int64), memoryview(joined.buffers()[2] or b"")
        ends = offsets[np.cumsum([0, *map(len, ids)])]
        return [str(data[a:b], errors="replace", encoding="utf-8").removeprefix(self.prefix) for a, b in pairwise(ends)]


@cache
def codec(path: str) -> Codec:
    """The codec of a model file, one for each worker."""
    return Codec(path)


def _coded(text: Column | str, model: str, restore: bool = False) -> Column:
    """A struct of the ``ids`` of a text and whether both libraries ``agreed`` on them. With
    ``restore``, also whether the ids decode to the text (``restored``); the same worker finds out,
    so that a task holds one codec and the ids aren't sent back to Python."""

    @F.arrow_udf("struct<ids: array<int>, agreed: boolean" + (", restored: boolean>" if restore else ">"))
    def of(texts: pa.Array) -> pa.Array:
        known, given = codec(model), [t or "" for t in texts.to_pylist()]
        ids, agreed = known.checked(given)
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        found = {"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]))), "agreed": pa.array(agreed, pa.bool_())}
        if restore:
            decoded = chain.from_iterable(known.decode(ids[i : i + COMPARED]) for i in range(0, len(ids), COMPARED))
            found["restored"] = pa.array([a == b for a, b in zip(decoded, given, strict=True)], pa.bool_())
        return pa.StructArray.from_arrays([*found.values()], names=[*found])

    return of(text)


def encode(text: Column | str, model: str) -> Column:
    """The ids of a text column; null texts have none. ``model`` is the path of a
    ``.model`` file on every executor."""
    return _coded(text, model)["ids"]


def decode(ids: Column | str, model: str) -> Column:
    """The texts of an id column; null stays null, and bytes that are no UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def of(lists: pa.Array) -> pa.Array:
        texts = codec(model).decode([x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32) for x in lists])
        return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return of(ids)


def round_trip(documents: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids, restored, agreed)`` for every row: the ids of its text, whether
    they decode to the same text, and whether both libraries give them. A text that
    holds the marker U+2581 comes back with a space there."""
    coded = documents.select(F.col(doc_id).alias("doc_id"), _coded(text, model, restore=True).alias("coded"))
    ids = F.col("coded.ids")
    return coded.select("doc_id", F.size(ids).cast("long").alias("n_tokens"), ids.alias("ids"), "coded.restored", "coded.agreed")
