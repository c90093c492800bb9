"""Corpus operators against brute force on small tables; all texts are made up for the tests.

``odd_docs`` holds nulls, empty texts, copies, a long text and a column whose name the operators use themselves.
"""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest

from ledgerloom.llm import (decontamination, hamming, main_text, near_duplicates, packing, personal_data, quality, repeats,
                            shards, token_counts)
from ledgerloom.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, part string"


def sentence(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choice(["an", "the", "or", "ti", "é", "wh"]) for _ in range(r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    shared = sentence(r, 60)
    out = [sentence(r, r.randint(1, 80)) for _ in range(40)]
    out += [f"{sentence(r, 10)} {shared} {sentence(r, 5)}" for _ in range(6)]
    out += [out[0], out[0], None, "", "", " ", "ab " * 200, sentence(r, 6000), "x" * 300, "<|endoftext|> <s> 12\n\n 😀"]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def odd_docs(spark, texts):
    return spark.createDataFrame([(k, t, None if k % 3 else "en", f"s{k % 2}", "p") for k, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(odd_docs, no_docs, texts):
    from sentencepiece import SentencePieceProcessor
    model = vocabulary("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(odd_docs, model).collect()}
    assert got == {k: (len((t or "").encode()), len(library.encode(t or ""))) for k, t in texts.items()}
    assert token_counts.count_tokens(no_docs, model).count() == 0


def test_packing_keeps_every_token_once(odd_docs, no_docs, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    pieces = [r.asDict() for r in packing.pack(odd_docs, ranks).collect()]
    for k, t in texts.items():
        own = sorted((p for p in pieces if p["doc_id"] == k), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*library.encode(t or "", add_special_tokens=False).ids, 1]
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:i]) for i in range(len(own))]
    for s in {p["sequence_id"] for p in pieces}:
        own = sorted((p for p in pieces if p["sequence_id"] == s), key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:i]) for i in range(len(own))]
        filled = sum(p["length"] for p in own)
        assert filled <= own[0]["window"] and (filled == own[0]["window"] or own[0]["window"] == 2048)
    assert packing.pack(no_docs, ranks).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_packed_windows_have_gaps_only_at_the_end(seed):
    r = random.Random(seed)
    lengths = [r.choice([1, r.randint(1, 300), r.randint(1, 6000)]) for _ in range(r.randint(1, 200))]
    windows = packing.pack_block(lengths)
    assert sum(n for _, pieces in windows for _, _, n in pieces) == sum(lengths)
    assert sum(size > sum(n for _, _, n in pieces) for size, pieces in windows) <= 1
    assert_cut_without_overlap(lengths, windows)


def assert_cut_without_overlap(lengths, windows):
    """Windows hold no more than their size, and their pieces cover each document exactly once."""
    assert all(sum(n for _, _, n in pieces) <= size for size, pieces in windows)
    ends = [0] * len(lengths)
    for d, start, n in sorted(piece for _, pieces in windows for piece in pieces):
        assert start == ends[d] and n > 0
        ends[d] += n
    assert ends == lengths


@pytest.mark.parametrize("lengths", [[600, 100], [300, 50], [2048, 700, 200, 100], [600, 300], [1024, 1023, 1]])
def test_a_rest_too_small_for_its_window_is_packed_whole(lengths):
    assert_cut_without_overlap(lengths, packing.pack_block(lengths))


def test_repeats_equal_brute_force(odd_docs, no_docs, texts):
    seen, want = set(), {}
    for k, t in texts.items():
        data = (t or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        want[k] = (sum(gone), bytes(b for b, g in zip(data, gone) if not g))
    got = {r["doc_id"]: (sum(s["length"] for s in r["spans"]), bytes(r["kept"])) for r in repeats.remove_repeats(odd_docs).collect()}
    assert got == want and sum(n for n, _ in want.values()) > 1000
    assert repeats.remove_repeats(no_docs).count() == 0


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_phrases_equal_brute_force(spark, odd_docs, no_docs, texts):
    items = {1: " ".join((texts[41] or "").split()[8:40]).upper(), 2: "no such words anywhere in it", 3: texts[3], 4: None, 5: "", 6: texts[41]}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    grams = {}
    for i, t in items.items():
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            grams.setdefault(tuple(w[k:k + 10]), set()).add(i)
    segments = decontamination.index_segments(odd_docs)
    for r in decontamination.find_phrases(segments, table).collect():
        w = words(texts[r["doc_id"]])
        hit, found = set(), set()
        for g, owners in grams.items():
            for k in range(len(w) - len(g) + 1):
                if tuple(w[k:k + len(g)]) == g:
                    hit |= set(range(k, k + len(g)))
                    found |= owners
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(w), len(hit), sorted(found))
    assert decontamination.find_phrases(decontamination.index_segments(no_docs), table).count() == 0


def test_proximity_matches_allow_words_between(spark):
    docs = spark.createDataFrame([(1, "one two extra three four"), (2, "one four two"), (3, "one two three four")], "doc_id long, text string")
    item = spark.createDataFrame([(9, "one two three four")], "item_id long, text string")
    found = lambda slop: {r["doc_id"] for r in decontamination.find_phrases(decontamination.index_segments(docs), item, slop=slop).collect() if r["n_hit"]}
    assert found(0) == {3} and found(1) == {1, 3}


def test_many_phrase_passes_equal_one(spark, odd_docs, texts):
    table = spark.createDataFrame([(k, texts[k]) for k in (3, 5, 41, 42)], "item_id long, text string")
    segments = decontamination.index_segments(odd_docs)
    key = lambda df: sorted((r["doc_id"], r["n_words"], r["n_hit"], tuple(sorted(r["items"]))) for r in df.collect())
    once = key(decontamination.find_phrases(segments, table))
    assert key(decontamination.find_phrases(segments, table, part_windows=30)) == once


def test_phrases_in_rows_without_an_id_or_with_that_of_another(spark):
    one, two = (" ".join(f"{w}{k}" for k in range(12)) for w in ("a", "b"))
    docs = spark.createDataFrame([(None, one), (2**60 + 1, two), (5, one), (5, f"{two} end"), (5, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(2**60 + 1, one), (None, two)], "item_id long, text string")
    segments = stored(decontamination.index_segments(docs), "postings")
    for part_windows in (1000, 2):
        found = decontamination.find_phrases(segments, items, part_windows=part_windows).collect()
        assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found), key=str) == sorted([
            (None, 12, 12, [2**60 + 1]), (2**60 + 1, 12, 12, [None]), (5, 12, 12, [2**60 + 1]), (5, 13, 12, [None]), (5, 1, 0, [])], key=str)


def test_near_duplicates_equal_brute_force(spark, no_docs):
    r = random.Random(3)
    base = [sentence(r, 150).split() for _ in range(8)]
    rows = {}
    for k in range(80):
        w = list(base[k % 8])
        for _ in range(r.randint(0, 6)):
            w[r.randrange(len(w))] = sentence(r, 1)
        rows[k] = " ".join(w)
    rows |= {100: None, 101: "", 102: "!!", 103: "one two", 104: "One  two", 105: rows[0]}
    sets = {k: frozenset(tuple(words(t)[i:i + 5]) for i in range(max(1, len(words(t)) - 4))) if words(t) else frozenset([t or ""]) for k, t in rows.items()}
    label = {k: k for k in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                if label[b] > label[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    got = {x["doc_id"]: x["class_id"] for x in near_duplicates.near_duplicates(docs).collect()}
    assert got == label
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_links_across_classes_are_complete(spark):
    r = random.Random(8)
    sets = {}
    for k in range(90):
        base = sets[r.randrange(k)] if k % 9 else frozenset(r.sample(range(400), r.randint(1, 60)))
        sets[k] = base ^ frozenset(r.sample(range(400), r.randint(0, 1 + len(base) // 8)))
    sets = {k: v for k, v in sets.items() if v}
    class_of = {k: k - k % 2 if k - k % 2 in sets else k for k in sets}
    expected = {(a, b) for a in sets for b in sets if class_of[a] < class_of[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])}
    assert len(expected) > 20
    members = spark.createDataFrame([(1, k) for k in sets], "key long, doc_id long")
    runs = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "doc_id long, runs array<int>")
    classes = spark.createDataFrame([(k, c) for k, c in class_of.items() if k % 2], "doc_id long, class_id long")
    got = near_duplicates.links_across(members, runs, classes, 0.8).collect()
    assert {(x["a"], x["b"]) for x in got} == expected and len(got) == len(expected)


def test_signatures_estimate_weighted_similarity():
    r = np.random.default_rng(1)
    element = r.integers(1, 1 << 62, 300).astype(np.uint64)
    a, b = r.uniform(0.2, 9, 300), r.uniform(0.2, 9, 300)
    agree = []
    for seed in range(20):
        e = near_duplicates.mix(element + np.uint64(seed))
        sig = near_duplicates.signatures(np.repeat([0, 1], 300), np.r_[e, e], np.r_[a, b], 2)
        agree.append((sig[0] == sig[1]).mean())
    assert abs(np.mean(agree) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_rules_equal_brute_force(spark, no_docs):
    # all addresses and numbers are made up
    r = random.Random(9)
    parts = ["a.b@x.co", "@", "é", "1.2.3.4", "001.2.3.256", "4539 1488 0343 6467", "4539148803436467", "+1 (555) 010-9999", "+12", " ", "-", ".",
             "x_y@mail.example.org_z@w.net", "\x01", "9", "😀", 'token = "9a8b7c6d5e4f3a2b1c0d9e8f"', "\n"]
    texts = {k: "".join(r.choice(parts) for _ in range(r.randint(0, 14))) for k in range(300)} | {900: None, 901: "", 902: "1.2.3.4 " * 300}
    docs = spark.createDataFrame([(k, t, "") for k, t in texts.items()], "doc_id long, text string, kind string")
    for row in personal_data.find_personal_data(docs).collect():
        text = texts[row["doc_id"]] or ""
        want = sorted((m.start(), i, m.end()) for i, (p, ok) in enumerate(BASE.values()) for m in re.finditer(p, text) if ok(m[0]))
        assert [(s["start"], list(BASE).index(s["kind"]), s["end"]) for s in row["spans"] if s["base"]] == want, text
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_labelers_agree_on_credentials_and_redaction_hides_them(spark):
    key = "9a8b7c6d5e4f3a2b1c0d9e8f"  # made up
    rows = [(k, f"log in with token = {key}{k} or write to me{k}@example.org today") for k in range(40)]
    rows += [(k, f"see commit {key}{k} for it") for k in range(40, 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = personal_data.find_personal_data(docs)
    hidden = {r["doc_id"]: r["text"] for r in docs.join(spans, "doc_id").select("doc_id", personal_data.redact(docs["text"], spans["spans"]).alias("text")).collect()}
    assert hidden[0] == "log in with token = [private] or write to [private] today"
    assert hidden[50] == rows[50][1]


def test_credentials_of_any_length_are_hidden(spark):
    key = "9a8b7c6d5e4f3a2b1c0d9e8f"  # made up, like the long ones
    keys = {k: f"{key}{k}" for k in range(40)} | {40: key * 9, 41: key * 3000, 42: "Abcdefgh" * 9 + key}
    rows = [(k, f"log in with token = {t} today") for k, t in keys.items()] + [(k, f"see commit {key}{k} for it") for k in range(50, 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"]] for r in personal_data.find_personal_data(docs).collect()}
    assert {k: spans[k] for k in keys} == {k: [(20, 20 + len(t))] for k, t in keys.items()}


def test_quality_is_learned_from_labels(spark, odd_docs, no_docs):
    r = random.Random(2)
    rows, labels = [], []
    for k in range(500):
        good = r.random() < 0.7
        text = sentence(r, 150)
        if not good:  # only one passage is bad
            text = text[:400] + " ".join(w.upper() + "!!" for w in sentence(r, 80).split()) + text[400:]
        rows.append((k, text))
        labels.append((k, int(good)))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")
    model = quality.train(docs, marks)
    scored = {x["doc_id"]: x["score"] for x in quality.score_documents(docs.join(marks.filter(quality.held_out("doc_id")), "doc_id"), model).collect()}
    assert len(scored) > 60 and np.mean([(s >= 0.3) == bool(dict(labels)[k]) for k, s in scored.items()]) > 0.95
    odd = {x["doc_id"]: x["score"] for x in quality.score_documents(odd_docs, model).collect()}
    assert len(odd) == odd_docs.count() and all(0 <= s <= 1 for s in odd.values())
    assert [x["score"] for x in quality.with_score(odd_docs, model).orderBy("doc_id").collect()] == pytest.approx([odd[k] for k in sorted(odd)], abs=1e-5)
    assert quality.score_documents(no_docs, model).count() == 0
    assert quality.train(docs, marks.limit(0)) is None


def test_shards_are_equal_in_bytes_and_slots_gapless(odd_docs, no_docs, spark):
    r = random.Random(4)
    docs = spark.createDataFrame([(k, "x" * r.randint(1, 900) + str(k), "en", f"s{k % 5}", "") for k in range(4000)], SCHEMA)
    rows = shards.shard_documents(docs, 16).toPandas()
    size = rows.groupby("shard")["size"].sum()
    assert len(rows) == 4000 and len(size) == 16 and size.max() < 1.03 * size.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert shards.shard_documents(odd_docs, 3).count() == odd_docs.count()
    assert shards.shard_documents(no_docs, 3).count() == 0


def test_nearest_codes_equal_brute_force(spark):
    r = np.random.default_rng(8)
    vectors = r.normal(size=(600, 64))
    vectors[100:160] = vectors[100]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [])], "id long, v array<double>")
    codes = table.select("id", hamming.sign_code("v").alias("code"))
    got = {}
    for x in hamming.nearest_codes(codes, codes.filter("id % 50 = 0"), 7).orderBy("query_id", "rank").collect():
        got.setdefault(x["query_id"], []).append((x["distance"], x["neighbor_id"]))
    bits = vectors > 0
    assert got == {q: sorted((int((bits[q] != b).sum()), k) for k, b in enumerate(bits))[:7] for q in range(0, 600, 50)}
    assert hamming.nearest_codes(codes.limit(0), codes, 7).count() == 0


def test_codes_of_long_vectors_depend_on_all_components(spark):
    r = np.random.default_rng(6)
    a = r.normal(size=200)
    rest = np.r_[a[:64], r.normal(size=136)]
    vectors = [a, a + r.normal(size=200) / 20, rest, -a]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "id long, v array<float>")
    code = [x["code"] for x in table.select("id", hamming.sign_code("v").alias("code")).orderBy("id").collect()]
    apart = [((c ^ code[0]) & (1 << 64) - 1).bit_count() for c in code]
    assert apart[0] == 0 and apart[1] < 8 < apart[2] < 40 and apart[3] == 64


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body>{header}<nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies and that is the way it is for you.</div>{open}<h1>A  title</h1>
<p>The first of the paragraphs is long enough to have many of the words that are in all of the texts &amp; so it is kept.</p><p>Short.
<p>And the last of them is as long as the first one was, with words that are not links but text for the reader.</p>{close}
<div id="comments"><p>I am a reader and this is what I have to say about the article that was on the page.</p></div>
<footer>All of the rights are reserved by the owner of the site.</footer></body></html>"""
TEXT = ("A title The first of the paragraphs is long enough to have many of the words that are in all of the texts & so it is kept. Short. "
        "And the last of them is as long as the first one was, with words that are not links but text for the reader.")


@pytest.fixture(scope="module")
def sf01_pages(spark, data_root):
    return [r["html"] for r in spark.read.parquet(str(data_root / "sf0.1" / "pages.parquet")).select("html").collect()]


def test_main_text_of_pages(spark):
    header = "<header><form>Search the site for all that is in it <input></form></header>"
    pages = [(1, PAGE.format(header=header, open="<article>", close="</article>")), (2, PAGE.format(header=header, open="<div>", close="</div>")),
             (3, None), (4, ""), (5, "<p"), (6, "<nav><a href='/'>Home</a></nav>")]
    table = spark.createDataFrame(pages, "page_id long, html string")
    got = {r["page_id"]: r["main_text"] for r in main_text.extract_main_text(table).collect()}
    assert got[1] == TEXT and got[2] == TEXT
    assert got[3] == got[4] == got[6] == ""


@pytest.mark.parametrize("page, text", [
    ('<div class="layout has-sidebar"><article><p>One.</p></article></div>', "One."),
    ('<div class="sidebar"><article><p>One.</p></article><p>Two.</p></div>', "One."),
    ('<article><h2 id="related-work">Related work</h2><p>One.</p><h2 id="search">Search</h2></article>', "Related work One. Search"),
    ('<article><figure><img src="a"><figcaption>A caption.</figcaption></figure><p><a href="/">All of it linked</a></p></article>', "A caption. All of it linked"),
    ('<article><p>One <span class="ad">buy <span>this</span> now</span> two.</p><div class="ad">Buy.</div><p>Three.</p></article>', "One two. Three."),
    ('<article><p>One.</p></article><div id="comments"><article class="comment"><p>Two.</p></article></div>', "One."),
    ('<article><p>One.</p><div class="ad-slot">Buy.</div><div class="related-posts">Two.</div></article>', "One."),
    ('<main><ul><li><a href="/">World</a></li><li><a href="/">Sports</a></li></ul><article><p>One.</p></article></main>', "One."),
    ('<article><p>One.</p><div class="reader-comments"><p>Two.</p></div><ol id="user-comments-list"><li>Three.</li></ol></article>', "One."),
])
def test_a_declared_article_loses_only_declared_regions(page, text):
    assert main_text.main_text(page) == text


def test_block_rules_find_the_text_of_pages_that_declare_no_article(sf01_pages):
    plain = [re.sub(r"<(/?)(article|main)\b", r"<\1div", html) for html in sf01_pages]
    same = [main_text.main_text(a) == main_text.main_text(b) for a, b in zip(sf01_pages, plain)]
    assert sum(same) >= 0.95 * len(same)


@pytest.mark.parametrize("piece", ["<a ", "<script ", "<!", "<div>", '<a "', "<div></p>"])
def test_broken_markup_takes_time_in_proportion(piece):
    times = []
    for size in (100_000, 800_000):
        began = time.process_time()
        main_text.main_text(piece * (size // len(piece)))
        times.append(time.process_time() - began)
    assert times[1] < 30 * times[0] + 1


def test_rows_without_an_id_repeat_all_others(spark):
    text = "".join(f"{k} and " for k in range(40))
    docs = spark.createDataFrame([(None, text), (9, text + "more"), (None, "short"), (None, text)], "doc_id long, text string")
    kept = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in repeats.remove_repeats(docs).collect())
    assert kept == [(0, ""), (0, ""), (0, "short"), (9, text + "more")]


def test_digest_of_kept_bytes_is_stable(odd_docs):
    digest = lambda: {r["doc_id"]: hashlib.sha256(r["kept"]).hexdigest() for r in repeats.remove_repeats(odd_docs.repartition(7)).collect()}
    assert digest() == digest()


def test_rare_words_are_tokenised_in_a_third_of_the_librarys_time():
    from tokenizers import Tokenizer
    r = random.Random(9)
    text = " ".join("".join(r.choices("aeioulnrst", k=9)) for _ in range(150_000))
    library, tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), packing.encoding(vocabulary("byte_bpe_50k.tiktoken"))
    began = time.process_time()
    ids = packing.encode(text, tokenizer)
    took = time.process_time() - began
    want = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == want and 3 * took < time.process_time() - began - took


def test_tables_of_large_values_are_stored_in_small_portions(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    def large(batches):
        for batch in batches:
            for _ in range(batch.num_rows):
                yield pa.RecordBatch.from_arrays([pa.array([os.urandom(2 << 20)])], ["value"])

    df = stored(spark.range(0, 24, 1, 1).mapInArrow(large, "value binary"), "large")
    file = pq.ParquetFile(df.inputFiles()[0].removeprefix("file:").replace("///", "/"))
    groups = [file.metadata.row_group(k).total_byte_size for k in range(file.metadata.num_row_groups)]
    assert df.count() == 24 and max(groups) < 20 << 20
