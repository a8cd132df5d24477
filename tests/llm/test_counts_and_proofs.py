"""Token counts, runs of repeated words and dataset manifests against plain statements of their rules."""

import hashlib
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from weatherwire.llm import jobs, manifest, periodic_runs, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, runs int, found string, _tree string, witness int"


def table(spark, texts):
    """Documents with further columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, None, "x", 7, 1, "f", "t", 2) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd():
    """Null, empty, blank, repeated, Unicode and very long texts, special strings, repeated and null ids."""
    rnd = random.Random(3)
    words = ["".join(rnd.choices("etaoinsh", k=rnd.randint(1, 7))) for _ in range(500)]
    long = " ".join(rnd.choices(words, k=60_000))
    return [
        (1, None), (2, ""), (3, " "), (4, "  two  spaces "), (5, "line\nbreaks\t\r\n"), (6, "a▁b ▁ <s></s><unk> <0x0A>"), (7, "日本語 \U0001f600 é é"),
        (8, long), (9, "x" * 5_000), (None, "no id"), (9, "ha " * 300), (10, "a b a b a b a b c c c c c c a b"), (11, "\x00 \x00 \x00 \x00 \x00 \x00"),
    ]


# ------------------------------------------------------------------ token counts

@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_are_those_of_the_library(spark, odd, model):
    from sentencepiece import SentencePieceProcessor

    encode = SentencePieceProcessor(model_file=model).encode
    want = sorted((i or 0, len((t or "").encode()), len(encode(t or "")), len(encode(t or "")) > 4096) for i, t in odd)
    assert sorted((r[0] or 0, *r[1:]) for r in token_counts.count_tokens(table(spark, odd), model).collect()) == want
    rnd, count = random.Random(1), token_counts.counter(model)
    for _ in range(20_000):
        text = "".join(rnd.choices("ab e ▁\n<s>0xth日", k=rnd.randint(0, 14)))
        assert count(text) == len(encode(text)), repr(text)


def test_known_words_are_bounded_and_single_ones_need_no_merge(model):
    from sentencepiece import SentencePieceProcessor

    merged = []
    encode = SentencePieceProcessor(model_file=model).encode
    pieces = [p.piece for p in token_counts.read_model(model).pieces]
    counts = token_counts.Counts(lambda texts: merged.append(texts) or encode(texts), pieces, most=10)
    merged.clear()
    assert counts[" the"] == counts[" and"] == 1 and not merged
    for i in range(50):
        assert counts[f" word{i}"] == len(encode(f"word{i}"))
    assert len(counts) <= len(counts.single) + 10


# ------------------------------------------------------------------ runs of repeated words

def plain_runs(words):
    """Every lag's stretches of equal words, by comparing all pairs of that lag."""
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        at = lag
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            if end > at and end - at + lag >= max(6, 4 * lag):
                found.setdefault((at - lag, end - at + lag), lag)
            at = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_equal_brute_force():
    rnd = random.Random(2)
    for _ in range(4_000):
        words = []
        for _ in range(rnd.randint(0, 4)):
            unit = [rnd.choice([b"a", b"b", b"c"][: rnd.randint(1, 3)]) for _ in range(rnd.randint(1, 9))]
            words += (unit * 7)[: rnd.randint(1, 60)]
        runs = periodic_runs.find_runs(words)
        assert runs == sorted(plain_runs(words), key=lambda r: (r[0], r[2]))
        repeats = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert periodic_runs.collapse(words, runs) == [w for i, w in enumerate(words) if i not in repeats]


def test_a_long_text_of_one_word_is_one_run():
    assert periodic_runs.find_runs([b"a"] * 200_000) == [(0, 200_000, 1)]


def test_run_digests(spark, odd):
    got = sorted(map(tuple, jobs.repeated_word_runs(table(spark, odd)).collect()), key=str)
    want = []
    for doc_id, text in odd:
        words = (text or "").encode().split()
        runs = periodic_runs.find_runs(words) if len(words) > 1_000 else plain_runs(words)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        repeats = {i for s, n, p in runs for i in range(s + p, s + n)}
        sha = lambda data: hashlib.sha256(data).hexdigest()
        want.append((
            doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            sha("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()), sha(b" ".join(w for i, w in enumerate(words) if i not in repeats)),
        ))
    assert got == sorted(want, key=str)
    kept = periodic_runs.collapse_runs(table(spark, odd))
    assert set(kept.columns) == {*SCHEMA.replace(",", "").split()[::2], "collapsed_text"}


# ------------------------------------------------------------------ manifests

def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of a list of nodes and the siblings of each on every level, from whole levels at once."""
    steps, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(place):
            run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
            steps[leaf].append((run[: at % 8], run[at % 8 + 1 :]))
            place[leaf] = at // 8
        nodes = [H(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], steps


def plain_manifest(rows):
    parts = defaultdict(list)
    for doc_id, lang, leaf in rows:
        parts[lang].append(((doc_id is not None, doc_id or 0), leaf))
    order = sorted(parts, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: plain_tree([leaf for _, leaf in sorted(parts[lang])]) for lang in order}
    root, above = plain_tree([trees[lang][0] for lang in order])
    return sorted(
        (leaf, trees[lang][0], root, [("".join(a), "".join(b)) for a, b in [*own, *over]])
        for lang, over in zip(order, above, strict=True)
        for (_, leaf), own in zip(sorted(parts[lang]), trees[lang][1], strict=True)
    )


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "": 8, "de": 1, "é": 65, "z": 64}, {"en": 4_097, "fr": 4_096, None: 8_300} | {f"l{i}": 2 for i in range(9)}])
def test_witnesses_equal_those_of_whole_levels(spark, sizes):
    rows = [(i if i else None, lang, H(str(lang), str(i))) for lang, n in sizes.items() for i in range(n)]
    random.Random(5).shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").withColumn("_node", F.lit(1)).withColumn("root", F.lit(2))
    proven = manifest.witnesses(frame, "lang", "doc_id").withColumn("folded", manifest.fold("leaf", "witness"))
    assert set(proven.columns) == {"doc_id", "lang", "leaf", "_node", "subroot", "root", "witness", "folded"}
    got = proven.collect()
    assert all(r["folded"] == r["root"] for r in got)
    assert sorted((r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["witness"]]) for r in got) == plain_manifest(rows)


def test_changed_copies_fail(spark, odd):
    documents = table(spark, [*odd, (12, "Upper"), (None, None)]).withColumn("copy", F.lower("text"))
    for row in jobs.verified_manifest(documents).join(documents.select("doc_id", "text", "copy"), "doc_id").where("doc_id != 9").collect():
        assert row["verified"] == (row["text"] == row["copy"]), row["doc_id"]
        text = "-" if row["text"] is None else f"{len(row['text'].encode())}:{row['text']}"
        assert row["leaf"] == H(f"{len(str(row['doc_id']))}:{row['doc_id']}", "1:x", "-", "1:7", text)


def test_empty_tables(spark, model):
    empty = table(spark, [])
    assert token_counts.count_tokens(empty, model).collect() == []
    assert jobs.repeated_word_runs(empty).collect() == []
    assert jobs.verified_manifest(empty.withColumn("copy", F.col("text"))).collect() == []
