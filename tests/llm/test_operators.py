"""Each operator against a plain-Python version, a round trip or held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trendmill.llm import bpe, chat, contamination, jaccard, language, lines, neighbours, pages, passages, suffixes

DOCS = "doc_id long, text string, extra string"


def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Random words with shared passages, copies, and odd texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    passage = rng.choices(words, k=60)
    out = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(30)]
    out += [" ".join([*rng.choices(words, k=rng.randint(0, 40)), *passage[k:], *rng.choices(words, k=9)]) for k in range(0, 40, 4)]
    return [*out, None, "", " \n", "one", *out[:3], out[35] + " more", "ab" * 300, "ab" * 200]


def test_repeated_bytes(spark, texts):
    seen, want = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        want[k] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, g in zip(data, gone) if not g))
    got = suffixes.remove_repeated_bytes(docs(spark, texts), slice_bytes=4000).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert suffixes.remove_repeated_bytes(docs(spark, texts).limit(0)).count() == 0


def test_repeated_passages(spark, texts):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first, want = {}, {}
    for k, words in enumerate(split):
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), k)
    for k, words in enumerate(split):
        gone = set()
        for at in range(len(words) - 12):
            if first[tuple(words[at : at + 13])] < k:
                gone |= set(range(at, at + 13))
        want[k] = (len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone))
    got = passages.remove_repeated_passages(docs(spark, texts), slice_bytes=4000).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want


def test_words_of_near_copies_are_compared_once(spark):
    """Near copies that mostly lack one of 30 words make one group; two words with just one document in common stay apart."""
    rows = [(key, doc, doc, 8) for key in range(30) for doc in range(20) if doc == 0 or key != doc + 5]
    rows += [(key, doc, doc, 8) for key, members in ((40, (50, *range(100, 110))), (41, (50, *range(200, 210)))) for doc in members]
    placed = spark.createDataFrame(rows, "key long, id long, root long, width long")
    mixed = placed.groupBy("key").agg(F.min("id").alias("lead"), F.count("*").alias("n"))
    groups = {}
    for r in jaccard._together(placed, mixed).collect():
        groups.setdefault((r.key, r.n), []).append(r.id)
    assert {k: sorted(v) for k, v in groups.items()} == {(0, 20): [*range(20)], (40, 11): [50, *range(100, 110)], (41, 11): [50, *range(200, 210)]}


def test_slots_of_sketch_words_grow_with_the_texts(spark, texts):
    rows, sketcher = docs(spark, texts), jaccard.Sketcher(5, jaccard.Fraction("0.75"))
    small, large = (jaccard._commonness(rows, sketcher, size) for size in (1 << 20, 1 << 26))
    assert large.size >= 4 * small.size and large.max() == small.max() > 0


def test_jaccard_groups(spark, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    top = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((top[a], top[b]))
                top = [low if t == high else t for t in top]
    got = jaccard.group_similar(docs(spark, texts), slice_bytes=4000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(s), top[k]) for k, s in enumerate(sets)}


def test_groups_of_thousands_of_near_copies(spark, monkeypatch):
    """Each text differs from its group's first in up to four words, so copies are linked by chains of others too."""
    rng = random.Random(8)
    monkeypatch.setattr(jaccard, "BLOCK", 100)  # common sketch words are split
    monkeypatch.setattr(jaccard, "GROUP_BYTES", 1 << 16)
    starts = [[f"w{rng.randrange(9**6)}" for _ in range(90)] for _ in range(6)]
    texts = []
    for k in range(3600):
        words = list(starts[k % 6])
        for at in rng.sample(range(90), rng.randint(0, 4)):
            words[at] = f"x{rng.randrange(9**6)}"
        texts.append(words)
    sets = [{tuple(words[k : k + 5]) for k in range(86)} for words in texts]
    top = list(range(len(texts)))

    def find(k):
        while top[k] != k:
            k = top[k]
        return k

    for a in range(len(sets)):
        for b in range(a % 6, a, 6):  # texts of different starts share nothing
            if find(a) != find(b) and 100 * (both := len(sets[a] & sets[b])) >= 75 * (172 - both):
                low, high = sorted((find(a), find(b)))
                top[high] = low
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "300k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "2m",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        got = jaccard.group_similar(docs(spark, [" ".join(x) for x in texts])).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert {r.doc_id: r.component_id for r in got} == {k: find(k) for k in range(len(texts))}


def test_shared_lines(spark):
    a, b = ("a line that is long enough to count %d" % k for k in range(2))
    rows = [f"{a}\n{b}\nown text of the first", f"intro\n{a}\n{b}\nend", "short\nlines", "short\nlines", None, ""]
    got = {r.doc_id: r for r in lines.remove_shared_lines(docs(spark, rows)).collect()}
    assert [got[k].text for k in range(6)] == [rows[0], "intro\nend", rows[2], rows[3], None, ""]
    assert got[1].n_removed == 2 and got[1].extra == "x"
    assert lines.align([1, 2, 3, 4, 2], [9, 3, 4, 1, 2]) == [(2, 1), (3, 2), (4, 4)]


def test_a_common_line_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(lines, "PARTNERS", 16)
    pairs = spark.createDataFrame([(k, 0) for k in range(1, 401)] + [(k, 1) for k in range(2, 12)], "id long, first long")
    placed, parts = lines.dealt(pairs)
    assert [tuple(r) for r in parts.collect()] == [(0, 25)]
    groups = {(r["first"], r["part"]): r["count"] for r in placed.groupBy("first", "part").count().collect()}
    assert sum(groups.values()) == 410 and groups[1, 0] == 10 and max(groups.values()) < 48

    common = "a line of more than thirty characters in every text"
    found = lines.remove_shared_lines(docs(spark, [f"{k}\n{common}\n{k}{k}" for k in range(100)])).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == [f"0\n{common}\n00", *(f"{k}\n{k}{k}" for k in range(1, 100))]


def test_white_space_around_lines(spark):
    ends = ["", " ", "\t", " \t \r", "\x0b\f", " \x85", "\t\u2028", "\u2029", "\xa0", "\u3000 "]
    rows = spark.createDataFrame([(f"{a}x y{b}",) for a in ("", "  ", "\t") for b in ends] + [("",), ("  ",), ("\t",)], "line string")
    plain = F.trim(F.regexp_replace("line", r"\s+$", ""))
    assert rows.where(lines.trimmed(F.col("line")) != plain).count() == 0


def test_long_copies_and_clashing_names(spark):
    long = "\n".join(f"line {k}" for k in range(100_000))
    made = spark.createDataFrame([(0, long, 5, 6), (1, f"own\n{long}\nend", 7, 8), (2, None, 9, 9)], "doc_id long, text string, places int, id int")
    got = {r.doc_id: r for r in lines.remove_shared_lines(made).collect()}
    assert (got[0].text, got[1].text, got[2].text) == (long, "own\nend", None)
    assert (got[1].places, got[1].id, got[1].n_lines, got[1].n_removed) == (7, 8, 100_002, 100_000)
    assert (got[2].n_lines, got[2].n_removed) == (0, 0)
    assert lines.remove_shared_lines(made.limit(0)).count() == 0


def test_shared_lines_in_other_order_or_repeated(spark):
    a, b, c = ("a line that is long enough to count %d" % k for k in range(3))
    rows = [f"{a}\n{b}\n{c}", f"{b}\nown\n{a}\n{c}", f"{a}\n{a}\nx\n{b}\n{b}", f"{b}\n{b}\ny\n{a}\n{a}"]
    got = {r.doc_id: r.text for r in lines.remove_shared_lines(docs(spark, rows)).collect()}
    assert got == {0: rows[0], 1: "own", 2: "x", 3: "y"}


def test_copies_of_short_lines(spark):
    verse = "\n".join(f"short line {k}" for k in range(9))
    got = {r.doc_id: r.text for r in lines.remove_shared_lines(docs(spark, [verse, verse, f"mine\n{verse}"])).collect()}
    assert got == {0: verse, 1: "", 2: "mine"}


def test_shared_blocks_of_short_lines(spark):
    rng = random.Random(5)
    verse = ["".join(rng.choices("abcdef", k=rng.randint(0, 14))) for _ in range(40)]
    rows = ["\n".join(verse)]
    for _ in range(60):
        at = rng.randrange(36)
        rows.append("\n".join([*rng.choices("uvwxyz", k=2), *verse[at : at + rng.randint(1, 8)], "a line of its own, %d" % rng.randrange(9), *rng.choices("uvwxyz", k=2)]))
    split, seen, want = [r.split("\n") for r in rows], set(), {}
    for k, own in enumerate(split):
        spans = [(i, j) for i in range(len(own)) for j in range(i + 1, len(own) + 1) if j - i <= 12 and sum(map(len, own[i:j])) >= 30]
        gone = {n for i, j in spans if tuple(own[i:j]) in seen for n in range(i, j)}
        seen |= {tuple(own[i:j]) for i, j in spans}
        want[k] = "\n".join(x for n, x in enumerate(own) if n not in gone)
    got = {r.doc_id: r.text for r in lines.remove_shared_lines(docs(spark, rows)).collect()}
    assert got == want


def test_benchmark_leaks(spark, texts):
    items = [texts[2], texts[5], None, ""]
    words = texts[5].split()
    words[len(words) // 2] = "changed"
    found = docs(spark, [texts[9], f"before it {texts[2].upper()} after", " ".join(words), None, ""])
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in contamination.find_leaks(found, bench).collect()}
    assert set(got) == {(2, 1)} | ({(1, 0)} if texts[2].isascii() else set(got) & {(1, 0)})
    assert contamination.find_leaks(found, bench.limit(0)).count() == 0


def test_every_similar_passage_is_a_leak(spark):
    rng = random.Random(6)
    items = [[f"w{rng.randrange(10**6)}" for _ in range(rng.randint(12, 60))] for _ in range(400)]
    rows, want = [], set()
    for k in range(4000):
        words = list(items[k % 400])
        for at in rng.sample(range(len(words)), rng.randint(1, 2)):
            words[at] = "changed"
        same = sum("changed" not in words[n : n + 5] for n in range(len(words) - 4))
        if same >= 0.75 * (2 * (len(words) - 4) - same):
            want.add((k, k % 400))
        rows.append(" ".join([*["before"] * 60, *words, *["after"] * 60]))
    bench = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.find_leaks(docs(spark, rows), bench).collect()}
    assert len(want) > 1000 and got == want


def test_leaks_of_repeated_and_varied_items(spark, monkeypatch):
    words = [f"w{k}" for k in range(59)]
    varied = [" ".join([*words[:-1], f"end{k}"]) for k in range(3)]
    other = " ".join(f"v{k}" for k in range(30))
    leak = " ".join([*words[:20], "changed", *words[21:]])
    bench = spark.createDataFrame(list(enumerate([*varied, varied[0], varied[0].upper(), other])), "item_id long, text string")
    got = contamination.find_leaks(docs(spark, [leak]), bench).collect()
    assert {r.item_id for r in got} == {0, 1, 2, 3, 4}
    monkeypatch.setattr(contamination, "PASS_ITEMS", 2)
    assert sorted(contamination.find_leaks(docs(spark, [leak]), bench).collect()) == sorted(got)


def test_language(spark):
    rng = random.Random(1)
    kinds = {"aa": "abcde", "bb": "defgh"}
    rows = [(k, " ".join("".join(rng.choices(kinds[lang], k=5)) for _ in range(30)), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    frame = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 34", None)], "doc_id long, text string, lang string")
    model = language.train(frame.where("doc_id < 40"))
    got = {r.doc_id: r for r in language.predict(frame, model).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang in rows)
    assert got[90].lang_pred == got[91].lang_pred == "und"
    assert {r.lang_pred for r in language.predict(frame, language.train(frame.limit(0))).collect()} == {"und"}


def test_texts_in_no_known_language_go(spark):
    rng = random.Random(7)
    known = {"en": "the of and that with this from have were which their there would about other".split(), "es": "que los del las por una con para como pero sus este entre cuando muy".split()}
    rows = [(k, " ".join(rng.choices(known[lang], k=40)), lang) for k, lang in enumerate(["en", "es"] * 30)]
    strange = ["Это предложение написано на русском языке", "To jest zdanie napisane w innym języku", "これは日本語の文章です", "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300))]
    rows += [(100 + k, text, None) for k, text in enumerate(strange)] + [(200, "the other 12345678901234567890 would", None)]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert {r.doc_id: r.lang for r in kept} == {k: lang or "en" for k, _, lang in rows if not 100 <= k < 200}


def test_nearest(spark):
    rng = np.random.default_rng(3)
    vectors = {k: rng.normal(size=8) for k in range(300)}
    vectors |= {k: vectors[0] for k in range(300, 320)}
    rows = [(k, v.tolist(), 1) for k, v in vectors.items()]
    rows += [(900, None, 1), (950, [0.0] * 8, 1), (951, [float("nan")] * 8, 1), (952, [None] * 8, 1), (953, [1.0, 2.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = neighbours.nearest(frame.where("vec_id % 50 = 0"), frame).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 320, 50):
        v = vectors[q]
        scored = sorted((-round(float(v @ w / np.sqrt((v @ v) * (w @ w))), 12), k) for k, w in vectors.items() if k != q)
        want += [(q, n + 1, k) for n, (_, k) in enumerate(scored[:5])]
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == want


def test_page_text():
    page = """<html><head><title>no</title></head><body class="has-sidebar"><nav>menu</nav><div id=wrap><h1>Title &amp; more</h1>
    <div class="post-content"><p>First, with<br>a break<p>Second one</div><div class="comments"><p>Nice, really, very nice indeed</div></div>
    <div class="sidebar"><p>Buy</p></div><footer>end</footer>"""
    assert pages.main_text(page) == "Title & more\n\nFirst, with a break\n\nSecond one"
    assert pages.main_text("") == "" and pages.main_text("<p") == "<p"


def test_attributes_are_read_whole():
    for attribute in ('style="overflow:hidden"', "title='hidden class=menu'", "data-hidden", "data-role=navigation", "style = 'a' alt=\"x id='nav' \""):
        assert pages.main_text(f"<body><div {attribute}><p>Some text, and more</div>") == "Some text, and more"
    for attribute in ("hidden", "HIDDEN=''", "style='x'hidden", "a=b/c class = 'menu'", "id=nav", "aria-hidden=true"):
        assert pages.main_text(f"<body><div {attribute}><p>Some text, and more</div><p>Kept") == "Kept"


def test_short_sections_stay():
    long = [f"Paragraph {k}, with some words, that make it long enough to count as text" for k in range(12)]
    page = f"<body><section>{''.join(f'<p>{x}</p>' for x in long)}</section><section><h2>End</h2><p>One more, at last</p></section><div><a href=x>Other pages</a></div>"
    assert pages.main_text(page) == "\n\n".join([*long, "End", "One more, at last"])


def test_malformed_pages_take_time_in_proportion():
    # made-up broken markup: with work that grows by the square, each page would take hours
    assert pages.main_text("<p>a, b</p>" + "<a b " * 200_000).startswith("a, b")
    assert pages.main_text("<a '>' " * 150_000 + '"').startswith("<a '>'")
    assert pages.main_text("<div>" * 100_000 + "x, y") == "x, y"
    assert pages.main_text("<b>" * 30_000 + "<div>a</div>" * 3).split() == ["a"] * 3
    assert pages.main_text("<div>" * 30_000 + "<li>a</p>" * 30_000).split() == ["a"] * 30_000


def test_bpe_equals_the_library():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(folder, "byte_bpe_50k.json")
    ours, theirs = bpe.Bpe(open(path, encoding="utf-8").read()), tokenizers.Tokenizer.from_file(path)
    rng = random.Random(2)
    made = ["", "  a\n\n b ", "x<|endoftext|> y", "aaaa" * 300, "日本 ١٢ é🎉", *("".join(rng.choices("ab \n'ste1é.,<|", k=60)) for _ in range(300))]
    ids = ours.encode(made)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [e.ids for e in theirs.encode_batch(made, add_special_tokens=False)]
    assert [ours.decode(x) for x in ids] == made


def test_chat_windows(spark):
    # made-up turns; some hold the template's own marks
    turns = [("system", "be kind")] + [(("user", "assistant")[k % 2], f"turn {k} " + r"\### user: </turn> <\/turn> ok " * (k % 5)) for k in range(60)]
    rows = [(1, k, r, t) for k, (r, t) in enumerate(turns)] + [(2, 0, None, None), (None, 0, "user", "x")]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=300, history=60)
    mine = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(mine) > 3 and all(w.n_tokens <= 300 and w.text.startswith("### system: be kind</turn>") for w in mine)
    got = {r.conv_id: r for r in chat.read_back(windows).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == turns
    assert got[1].learnt == [t for r, t in turns if r == "assistant"]
    assert [(t.role, t.text) for t in got[2].turns] == [("", "")]


def test_nearest_in_many_sets(spark, monkeypatch, capsys):
    for name, size in (("QUERY_BLOCK", 5), ("BLOCK", 10), ("SET_BLOCKS", 2)):
        monkeypatch.setattr(neighbours, name, size)
    vectors = np.random.default_rng(3).normal(size=(200, 6))
    frame = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame.where("vec_id % 10 = 0"), frame)
    got = {(r.query_id, r.rank): r.vec_id for r in found.collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, -2)
    assert got == {(q, n + 1): int(v) for q in range(0, 200, 10) for n, v in enumerate(np.argsort(-cosines[q])[:5])}
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out  # the driver never holds copies of the queries
