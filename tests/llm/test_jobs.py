"""Every corpus job and every stage of the pipeline against a plain version of what it
returns, digests included, over small tables made up for the test."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_texts import PATTERNS, groups, plain_simhash, prose, valid, without_repeats
from tests.llm.test_vectors import best, links
from weatherwire.llm import jobs, packing

SHARED = prose(2, 60)
LONG = prose(6, 12_000)
#: Null, empty, blank, repeated, near-equal and long texts, personal data that belongs to nobody, and passages that two texts share.
TEXTS = [
    None, "", " \n\t ", "one", "ONE", prose(1, 300), prose(1, 300), prose(1, 300).upper(), f"{prose(3, 80)} {SHARED} {prose(4, 30)}", f"{SHARED}\n{prose(5, 70)}",
    LONG, "mail jo@example.org or jo.b@mail.example.com, host 10.0.0.1 not 300.1.1.1", "card 4111 1111 1111 1111, call +49 (30) 1234-5678 now 日本", "a b c " * 400,
]
DOCUMENTS = [(3 * i + 1, t, None if i % 4 == 0 else "en", "web" if i % 3 else None, None if t is None else len(t)) for i, t in enumerate(TEXTS)]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("corpus"))
    rnd = np.random.default_rng(2)
    vectors = [[float(np.float32(x)) for x in v] for v in rnd.normal(size=(70, 6))]
    rows = [(i, v, "a") for i, v in enumerate([*vectors, *vectors[:9], [0.0] * 6, None])]
    good, bad = prose(8, 200), "click here !!! $$$ " * 30
    more = [(1_000 + i, (good if i % 2 else bad) + f" {i}", "en", "web", 5) for i in range(60)]
    tables = {
        "documents": (DOCUMENTS, "doc_id long, text string, lang string, source string, n_chars long"),
        "labelled": ([*DOCUMENTS, *more], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, i % 2, 0) for i in range(1_000, 1_060)], "doc_id long, quality int, toxic int"),
        "embeddings": (rows, "vec_id long, embedding array<float>, label string"),
        "pages": ([(1, "u", f"<nav>Menu</nav><article><p>{prose(9, 60)} &amp; é</p></article>"), (2, "u", None), (3, "v", "")], "page_id long, url string, html string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{place}/{name}.parquet")
    return place, rows


def collected(df):
    return sorted(map(tuple, df.collect()))


def test_personal_data(spark, folder):
    found = {r["doc_id"]: r for r in jobs.personal_data_spans(spark, folder[0]).collect()}
    for doc_id, text, *_ in DOCUMENTS:
        spans = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
        row = found.pop(doc_id)
        assert [row[f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in spans) for k in PATTERNS]
        listed = [f"{k}:{a}:{b}" for k, a, b in spans]
        assert row["base_sha256"] == sha(",".join(listed)) and set(listed) <= set(row["spans"].split(","))
    assert not found


def test_nearest_vectors(spark, folder):
    assert collected(jobs.nearest_vectors(spark, folder[0]).select("query_id", "rank", "vec_id", "score")) == best(folder[1], 20)


def test_near_vectors(spark, folder):
    want = [(i, *row) for i, row in links(folder[1], 0.95).items()]
    assert collected(jobs.near_duplicate_vectors(spark, folder[0]).select("vec_id", "n_links", "component_id", "kept")) == sorted(want)


def checked_sequences(rows, texts):
    """Pieces cover each text's ids in order, and sequences have no gaps."""
    encode = Tokenizer.from_file(packing.tokenizer_path()).encode
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for doc_id, own in pieces.items():
        ids = np.array([*encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for number, r in enumerate(sorted(own, key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (number, at) and (r["length"] == 1024 or number == 0)
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : at].tobytes())
        assert at == len(ids)
    for held in sequences.values():
        ends = [a + n for a, n in sorted(held)]
        assert [a for a, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_packed_sequences(spark, folder):
    checked_sequences(jobs.packed_sequences(spark, folder[0]).collect(), {i: t for i, t, *_ in DOCUMENTS})


def test_a_large_batch_fills_its_sequences(spark):
    """10,000 texts of all lengths in one batch; the bound is their tokens over the capacity."""
    words = prose(7, 900).split()
    texts = spark.range(10_000).select(F.col("id").alias("doc_id"), F.expr(f"array_join(slice(array({','.join(map(repr, words))}), 1, int(1 + pow(rand(3), 2) * 899)), ' ')").alias("text"))
    placed = packing.pack(texts.coalesce(1), packing.tokenizer_path()).agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert placed[1] <= 1.005 * placed[0] / 1024


def test_repeated_passages(spark, folder):
    want = [(i, n, removed, sha(kept)) for i, n, removed, kept in without_repeats([r[:2] for r in DOCUMENTS], 50)]
    assert any(w[2] for w in want)
    assert collected(jobs.repeated_passages(spark, folder[0]).select("doc_id", "n_words", "n_removed", "kept_sha256")) == sorted(want)


def test_shards(spark, folder):
    rows = {r["doc_id"]: r for r in jobs.document_shards(spark, folder[0]).collect()}
    slots = defaultdict(list)
    for doc_id, text, *_ in DOCUMENTS:
        r = rows.pop(doc_id)
        data = (text or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 1, zlib.crc32(data), "key")
        assert 0 <= r["shard"] < 8 and r["grown_shard"] in (r["shard"], 8)
        slots[r["shard"]].append(r["slot"])
    assert not rows and all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_sentencepiece_ids(spark, folder):
    encode = SentencePieceProcessor(model_file=packing.tokenizer_path("piece_bpe_32k.model")).encode
    rows = {r["doc_id"]: r for r in jobs.sentencepiece_ids(spark, folder[0]).collect()}
    assert {i: r["ids"] for i, r in rows.items()} == {i: encode(t or "") for i, t, *_ in DOCUMENTS}
    assert all(r["restored"] and r["agreed"] and r["n_tokens"] == len(r["ids"]) for r in rows.values())


def test_near_documents(spark, folder):
    prints = {i: plain_simhash(t) for i, t, *_ in DOCUMENTS}
    component = groups(prints, 3)
    assert collected(jobs.near_duplicate_documents(spark, folder[0]).select("doc_id", "fingerprint", "component_id")) == [(i, f"{p:016x}", component[i]) for i, p in prints.items()]


def test_quality_columns(spark, data_root):
    rows = jobs.document_quality(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) >= 200
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)


def test_page_text(spark, folder):
    text = f"{prose(9, 60)} & é"
    assert collected(jobs.page_main_text(spark, folder[0]).select("page_id", "url", "text", "n_chars")) == [(1, "u", text, len(text)), (2, "u", "", 0), (3, "v", "", 0)]


# ------------------------------------------------------------------ pipeline

@pytest.fixture(scope="module")
def documents(spark, folder):
    """The documents and a repeated row."""
    return spark.createDataFrame([*DOCUMENTS, DOCUMENTS[5]], "doc_id long, text string, lang string, source string, n_chars long")


def test_the_classifier_stage_drops_what_it_rejects(spark, folder):
    labelled = spark.read.parquet(f"{folder[0]}/labelled.parquet")
    model = jobs.quality_model(spark, folder[0], labelled)
    from weatherwire.llm import quality

    kept = corpus_pipeline.keep_good(spark, labelled, folder[0])
    assert kept.columns == labelled.columns
    scores = labelled.select("doc_id", quality.score("text", model).alias("s"))
    assert kept.count() == labelled.count() - scores.where(F.col("s") < jobs.GOOD).count()


def test_one_document_of_each_group_stays(spark, folder, documents):
    kept = corpus_pipeline.keep_distinct(spark, documents, folder[0])
    component = groups({i: plain_simhash(t) for i, t, *_ in DOCUMENTS}, 3)
    want = [r for r in [*DOCUMENTS, DOCUMENTS[5]] if component[r[0]] == r[0]]
    assert kept.columns == documents.columns and sorted(kept.collect(), key=str) == sorted(want, key=str)


def test_repeated_passages_are_cut(spark, folder, documents):
    kept = {r["doc_id"]: r for r in corpus_pipeline.cut_repeats(spark, documents, folder[0]).collect()}
    for doc_id, n, removed, text in without_repeats([r[:2] for r in DOCUMENTS], 50):
        want = text if removed else dict(r[:2] for r in DOCUMENTS)[doc_id]
        assert kept[doc_id]["text"] == want and kept[doc_id]["n_chars"] == (None if want is None else len(want))


def test_personal_data_is_hidden(spark, folder, documents):
    hidden = corpus_pipeline.hide_personal_data(spark, documents, folder[0])
    texts = {r["doc_id"]: r["text"] for r in hidden.collect()}
    assert hidden.columns == documents.columns and hidden.count() == documents.count()
    assert "example" not in texts[34] and "300.1.1.1" in texts[34] and "4111" not in texts[37] and "日本" in texts[37]
    assert all(texts[i] == t for i, t, *_ in DOCUMENTS if i not in (34, 37))


def test_the_whole_pipeline(spark, data_root):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality classifier", "near duplicates", "repeated passages", "personal data", "packing"]
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    lengths = rows.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert rows.count() > 0 and lengths.where("n != end OR n > 1024").count() == 0
