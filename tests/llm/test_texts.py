"""Operators on texts against plain statements of their rules, over rows made up for the test."""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weatherwire.llm import main_text, packing, passages, personal_data, quality, sentencepiece_codec, sharding, simhash
from weatherwire.llm.tables import read

SCHEMA = "doc_id long, text string, lang string, hash string, print int"


def table(spark, rows):
    """Documents with further columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, None, "x", 7) for i, t in rows], SCHEMA)


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("etaoinshrdlu", k=rnd.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd():
    """Null, empty, blank, repeated, near-equal, Unicode and very long texts, and repeated and null ids."""
    base = prose(1, 300)
    near = base.replace(" ", "  ", 1).replace(base.split()[40], "swapped", 1)
    shared = prose(2, 60)
    return [
        (5, base), (3, base), (9, near), (1, None), (2, ""), (4, " \n\t "), (6, f"{prose(3, 80)} {shared} {prose(4, 30)}"),
        (7, f"{shared}\n{prose(5, 70)}"), (8, prose(6, 30_000)), (10, "one"), (11, "ONE"), (12, "a b"), (None, base),
        (13, "é　ü \x1c日本 \U0001f600" * 40), (14, " ".join(["same"] * 200)), (15, " ".join(["same"] * 120)), (5, "another text of 5"),
    ]


# ------------------------------------------------------------------ personal data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "card":
        odd = digits[::-1]
        return 13 <= len(digits) <= 19 and sum(odd[::2] + [x for d in odd[1::2] for x in divmod(2 * d, 10)]) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_equals_the_patterns():
    rnd = random.Random(1)
    parts = ["@", "a", "b.c", ".", "1", "25", "4111 1111 1111 1111", "-", " ", "+", "(", ")", "9", "192.168.0.1", "é", "://", "x@y.z", "0007", "+1 (555) 010-9999"]
    for _ in range(20_000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 25)))
        want = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [s for s in personal_data.find(text) if s[0] in PATTERNS] == want, text


def test_values_are_hidden_to_their_end():
    # All values are made up for the test.
    token, long = "eyJh1." + "a9_-" * 50 + ".c2ln==", "x7" * 300
    assert personal_data.hide(f"token: {token}, api_key={long}. Next") == "token: [account], api_key=[account]. Next"
    assert personal_data.hide("IBAN: DE89 3704 0044 0532 0130 00 at 12 banks") == "IBAN: [account] at 12 banks"
    assert personal_data.hide("IBAN: DE88 3704 0044 0532 0130 00") == "IBAN: DE88 3704 0044 0532 0130 00"
    assert personal_data.hide(f"ftp://{long}:{long}@host/") == "ftp://[login]@host/"


def test_added_spans_and_redaction(spark, odd):
    text = "é password=abc123def, https://jo:pw1@host.example/x, Account no: DE0012345 and a.b@c.org"  # made up for the test
    assert [(k, text[s:e]) for k, s, e in personal_data.find(text)] == [
        ("email", "pw1@host.example"), ("email", "a.b@c.org"), ("login", "jo:pw1"), ("account", "abc123def"), ("account", "DE0012345"),
    ]
    hidden = personal_data.hide(text)
    assert hidden == "é password=[account], https://[login]/x, Account no: [account] and [email]"
    docs = table(spark, [*odd, (20, text)])
    got = personal_data.redact(docs)
    assert got.columns == docs.columns and got.count() == docs.count()
    assert got.where("doc_id = 20").first().text == hidden and got.where("doc_id = 1").first().text is None


# ---------------------------------------------------------------------- passages


def without_repeats(rows, window):
    """Word lists with the words to remove as None."""
    first = {}
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, words in split:
        for s in range(len(words) - window + 1 if i is not None else 0):
            key = tuple(words[s : s + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        kept = list(words)
        for s in range(len(words) - window + 1 if i is not None else 0):
            if first[tuple(words[s : s + window])] < i:
                kept[s : s + window] = [None] * window
        out.append((i, len(words), kept.count(None), " ".join(w for w in kept if w is not None)))
    return out


@pytest.mark.parametrize("window", [1, 2, 5, 50])
def test_passages_equal_brute_force(spark, odd, window):
    got = passages.remove_repeats(table(spark, odd), window)
    assert got.columns == [*SCHEMA.replace(",", "").split()[::2], "n_words", "n_removed", "kept_text"]
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, got.select("doc_id", "n_words", "n_removed", "kept_text").collect()), key=key) == sorted(without_repeats(odd, window), key=key)


def test_passages_of_the_corpus(spark, data_root):
    docs = read(spark, f"{data_root}/sf0.001", "documents")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = passages.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_text")
    want = without_repeats(rows, 50)
    assert sorted(map(tuple, got.collect())) == sorted(want) and any(r[2] for r in want)


# ----------------------------------------------------------------------- simhash


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict, radius: int) -> dict:
    """Smallest reachable id by repeated comparison of all pairs."""
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            low = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= radius)
            changed |= low < component[i]
            component[i] = min(low, component[i])
    return component


def test_simhash_equals_brute_force(spark, odd):
    rows = [r for r in odd if r != (5, "another text of 5")]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(table(spark, rows)).collect()}
    prints = {i: plain_simhash(t) for i, t in rows if i is not None}
    want = groups(prints, 3)
    assert {i: v for i, v in got.items() if i is not None} == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}
    assert got[None] == (got[3][0], None)


def test_every_near_pair_shares_a_key():
    rnd = random.Random(3)
    for radius in (1, 2, 3, 4):
        masks = simhash.covering_masks(radius)
        for _ in range(3000):
            apart = sum(1 << b for b in rnd.sample(range(64), radius))
            assert any(apart & m == 0 for m in (x % (1 << 64) for x in masks))


def test_hot_bucket_is_split_and_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rnd = random.Random(4)
    prints = {i: p for i, p in enumerate({sum(1 << b for b in rnd.sample(range(12), 3)) << 20 | rnd.choice([0, 1 << 60]) for _ in range(150)})}
    frame = spark.createDataFrame(list(prints.items()), "node long, print long")
    from weatherwire.llm.components import connected_components

    got = dict(map(tuple, connected_components(simhash.near_links(frame, 3)).collect()))
    assert {i: got.get(i, i) for i in prints} == groups(prints, 3)


# ------------------------------------------------------- packing and token ids


def test_packing_is_an_exact_partition(spark, odd):
    path = packing.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    special = (21, "before <|endoftext|> after  two spaces \n and\ttabs ")
    rows = packing.pack(table(spark, [*odd, special]).coalesce(1), path).collect()
    want = {}
    for i, t in [*odd, special]:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        start, length = 0, len(ids) % 1024 or min(len(ids), 1024)
        while start < len(ids):
            crc = __import__("zlib").crc32(b"".join(x.to_bytes(4, "little") for x in ids[start : start + length]))
            want.setdefault(i, []).append((start, length, crc))
            start, length = start + length, 1024
    got = {}
    for r in rows:
        got.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32))
    assert {i: sorted(x) for i, x in got.items()} == {i: sorted(x) for i, x in want.items()}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= -(-sum(r.length for r in rows) // 1024) + 1


def test_best_fit_takes_the_tightest_and_closes_the_fullest():
    packer = packing.BestFit(10, most_open=2)
    assert [packer.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [packer.place(n) for n in (6, 7, 8, 4, 3, 2)] == [(2, 0), (3, 0), (4, 0), (2, 6), (5, 0), (4, 8)]


def test_sentencepiece_parity_and_round_trip(spark, odd):
    from sentencepiece import SentencePieceProcessor

    path = packing.tokenizer_path("piece_bpe_32k.model")
    own, codec = SentencePieceProcessor(model_file=path), sentencepiece_codec.codec(path)
    rnd = random.Random(2)
    parts = [" ", "  ", "a", "the", "\n", "<s>", "</s>", "▁", "é", "日本", "\U0001f600", "\t", "\xa0", " " * 17, "<0x41>"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(5000)]
    ids = codec.encode(texts)
    assert [x.tolist() for x in ids] == own.encode(texts)
    assert codec.decode(ids) == [t.replace("▁", " ") for t in texts]
    rows = sentencepiece_codec.round_trip(table(spark, odd), path).collect()
    assert len(rows) == len(odd) and all(r.restored and r.n_tokens == len(r.ids) for r in rows)
    assert sorted(r.n_tokens for r in rows) == sorted(len(own.encode(t or "")) for _, t in odd)


def test_round_trip_takes_one_worker_a_task(spark, odd, capsys):
    sentencepiece_codec.round_trip(table(spark, odd), packing.tokenizer_path("piece_bpe_32k.model")).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


# ------------------------------------------------------------- sharding, quality


def test_shards_move_into_the_new_one_only(spark, odd):
    many = table(spark, [*odd, *((i, f"text {i}") for i in range(100, 4100)), *[(77, "hot")] * 500]).repartition(5)
    rows = sharding.assign_shards(many).collect()
    assert len(rows) == many.count()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.doc_id, set()).add((r.shard, r.grown_shard))
        assert r.grown_shard in (r.shard, 8)
    assert all(len(x) == 1 for x in by_id.values())
    for shard in range(8):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert 350 < len([i for i, x in by_id.items() if (shard in [y[0] for y in x])]) < 650
    text = next(r for r in rows if r.doc_id == 13)
    raw = dict(odd)[13].encode()
    assert (text.size, text.text_crc32) == (len(raw) + 1, __import__("zlib").crc32(raw))


def test_shard_weights_count(spark):
    tree = {"a": {"a1": {0: 1, 1: 3}}, "b": {"b1": {2: 4, 3: 0}}}
    counts = dict(map(tuple, spark.range(8000).select(sharding.shard(F.col("id"), tree).alias("s")).groupBy("s").count().collect()))
    assert set(counts) == {0, 1, 2} and all(abs(counts[s] - 1000 * w) < 200 for s, w in ((0, 1), (1, 3), (2, 4)))


def test_quality_separates_held_out_documents(spark, data_root, odd):
    folder = f"{data_root}/sf0.1"
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels").selectExpr("doc_id", "quality label")
    model = quality.fit(docs, labels.where("doc_id % 5 != 0"))
    tested = docs.join(labels.where("doc_id % 5 = 0"), "doc_id").select("label", (quality.score("text", model) >= 0.3).cast("int").alias("p"))
    counts = {(r.label, r.p): r["count"] for r in tested.groupBy("label", "p").count().collect()}
    right = counts.get((0, 0), 0) + counts.get((1, 1), 0)
    assert right / sum(counts.values()) > 0.98
    assert counts.get((1, 0), 0) / (counts.get((1, 0), 0) + counts[1, 1]) < 0.01
    scores = [r.s for r in table(spark, odd).select(quality.score("text", model).alias("s")).collect()]
    assert len(scores) == len(odd) and all(0 <= s <= 1 for s in scores)


def test_every_text_is_compared_with_the_library(monkeypatch):
    codec = sentencepiece_codec.Codec(packing.tokenizer_path("piece_bpe_32k.model"))
    right = codec._by_word
    monkeypatch.setattr(codec, "by_word", True)
    monkeypatch.setattr(codec, "_by_word", lambda texts: [x[:-1] if i == 1 else x for i, x in enumerate(right(texts))])
    with pytest.raises(ValueError, match="disagree"):
        codec.encode(["one text", "another text", "a third"])


# ---------------------------------------------------------------------- web pages


def test_main_text_leaves_furniture_out():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home">
      <header><h2>Site name</h2></header><nav><ul><li>Home<li>About</ul></nav><div class="cookie notice"><div>We use</div> cookies</div>
      <article><header><h1>A  title &amp; more</h1></header><p>First <b>bold</b>&nbsp;words<br>go on.</p><script>var x = "<p>no</p>";</script>
      <div class="ad">Buy</div><p>Second one, which is long enough to count as running text.</article>
      <section id="comments"><p>Great post, I think that it is very long as comments go, and so on and on.</p></section>
      <form><input type=text>Search</form><footer>&copy; Site</footer>"""
    assert main_text.extract(page) == "A title & more\nFirst bold words go on.\nSecond one, which is long enough to count as running text."
    assert [main_text.extract(x) for x in ("", "   ", "<p>", "<!-- open", "plain text", "<p>a<p>b</p", "<script>x")] == ["", "", "", "", "plain text", "a\nb", ""]


LONG = "A paragraph of running text that goes on for long enough to count as such, whatever stands beside it."


def test_short_blocks_beside_adverts_stay():
    for start, end in (("<article>", "</article>"), ("<div>", "</div>")):
        page = f"<body>{start}<h1>Storm over the bay</h1><div class='share-bar'>Tell</div><p>{LONG}</p><div class=ad>Buy</div><p>The end.</p>{end}"
        assert main_text.extract(page) == f"Storm over the bay\n{LONG}\nThe end."


def test_unmarked_menus_go():
    menu = "".join(f"<li><a href=/{i}>A rather long entry of the menu, number {i}</a></li>" for i in range(5))
    for start, end in (("<article>", "</article>"), ("<div><div>", "</div></div>")):
        page = f"<body><div><ul>{menu}</ul></div>{start}<h1>Title</h1><p>{LONG}</p>{end}<div>&copy; Somebody</div><ul>{menu}</ul>"
        assert main_text.extract(page) == f"Title\n{LONG}"


def test_marks_are_whole_names_and_end_where_their_element_does():
    for name in ("content no-sidebar", "has-comments"):
        assert main_text.extract(f"<div class='{name}'><p>{LONG}</p></div>") == LONG
    assert main_text.extract(f"<div><p class='notice'>We use cookies<p>{LONG}<p>{LONG}</div>") == f"{LONG}\n{LONG}"
    assert main_text.extract(f"<ul><li class=ad>Buy<li>{LONG}</ul>") == LONG
    assert main_text.extract(f"<div><ul><li class=ad>Buy</ul><p>{LONG}</div>") == LONG


def test_main_text_of_pages(spark, data_root):
    """Against the text inside the one element that the pages put their article in."""
    import html

    pages = read(spark, f"{data_root}/sf0.01", "pages")
    for r in pages.select("html", main_text.main_text("html").alias("text")).collect():
        inside = re.search(r"<article>(.*?)(</article>|$)", r.html, re.DOTALL)[1].replace("<br>", " ")
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:h\d|p|li|ul|table|tr|td|div|blockquote|pre)\b[^>]*>", inside))
        assert r.text == "\n".join(b for b in blocks if b)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_tables_without_texts(spark, rows):
    docs = table(spark, rows)
    path = packing.tokenizer_path()
    assert passages.remove_repeats(docs).count() == len(rows)
    assert simhash.near_duplicates(docs).count() == len(rows)
    assert packing.pack(docs, path).count() == len(rows)
    assert sharding.assign_shards(docs).count() == len(rows)
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert docs.select(quality.score("text", model)).count() == len(rows)
    assert hashlib.sha256(b"").hexdigest() == docs.unionByName(table(spark, [(1, None)])).select(
        F.sha2(main_text.main_text("text"), 256).alias("h")).first().h


def test_articles_of_others_go_with_what_holds_them():
    """Reader comments and cards that are marked up as articles; made up for the test."""
    comment = f"<article class='comment-body'><p>{LONG}</p></article>"
    main = f"<article><h1>Title</h1><p>{LONG}</p></article>"
    for beside in (
        f"<section id=comments><ol>{comment * 2}</ol></section>", f"<div>{comment}</div>", f"<aside><article><p>{LONG}</p></article></aside>",
        f"<div class='related-posts'><article>{LONG}</article></div>", f"<div class='comment-body'>{LONG}</div>", f"<div class='user-comments'><p>{LONG}</p></div>",
    ):
        assert main_text.extract(f"<body>{main}{beside}</body>") == f"Title\n{LONG}", beside
    assert main_text.extract(f"<div class='comments-open'>{main}</div>") == f"Title\n{LONG}"


def test_a_form_around_the_page_is_no_search_box():
    search = "<form action=/find><p>Search these pages</p><input></form>"
    for main in (f"<article><p>{LONG}</p></article>", f"<div><p>{LONG}</p><p>{LONG}</p></div>"):
        text = main_text.extract(f"<body>{search}{main}</body>")
        assert text and main_text.extract(f"<body><form id=page>{search.replace('form', 'div')}{main}</form></body>").endswith(text)


def test_quotes_inside_unquoted_values_are_text_of_the_value():
    assert main_text.extract(f"<p title=don't>{LONG}</p><p title='a > b' id=x>{LONG}</p><p data-x=\"it's\">{LONG}") == "\n".join([LONG] * 3)


def test_time_grows_with_the_length_of_a_page():
    import time

    def seconds(n: int) -> float:
        start = time.perf_counter()
        main_text.extract("<div>a</p>" * n)
        return time.perf_counter() - start

    seconds(100)
    assert seconds(20_000) < 12 * seconds(4_000) + 0.2


def test_passages_take_any_column_names(spark):
    rows = [(1, prose(2, 60), 5, 6, 7, 8), (2, prose(2, 60), 5, 6, 7, 8)]
    names = ["_id", "_repeated", "_cut", "a.b"]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    got = passages.remove_repeats(docs)
    assert got.columns == [*docs.columns, "n_words", "n_removed", "kept_text"]
    assert sorted((r[0], *r[2:8]) for r in got.collect()) == [(1, 5, 6, 7, 8, 60, 0), (2, 5, 6, 7, 8, 60, 60)]


def test_a_differing_text_has_the_ids_of_its_library(monkeypatch):
    codec = sentencepiece_codec.Codec(packing.tokenizer_path("piece_bpe_32k.model"))
    right = codec._by_word
    monkeypatch.setattr(codec, "_by_word", lambda texts: [x[:-1] if i == 1 else x for i, x in enumerate(right(texts))])
    texts = ["one text", "another text", "a third", "one text"]
    ids, agreed = codec.checked(texts)
    assert [x.tolist() for x in ids] == codec.own.encode(texts) and agreed == [True, False, True, True]
