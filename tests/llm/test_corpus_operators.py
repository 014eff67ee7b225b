"""Corpus operators on small tables made up for the tests, against brute-force versions,
exact round trips or hand-written results. Every table also has nulls, empty texts,
repeated rows and a column with a clashing name."""

from __future__ import annotations

import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

from keygraph.llm import near_dedup
from keygraph.llm.chunked_bpe import decode_ids, encode_texts
from keygraph.llm.decontaminate import drop_contaminated, find_benchmark_passages
from keygraph.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, merge_runs
from keygraph.llm.main_text import extract_main_text, main_text
from keygraph.llm.near_dedup import drop_near_duplicates, near_duplicates
from keygraph.llm.preferences import format_preferences
from keygraph.llm.quality import isotonic_curve, score_quality
from keygraph.llm.range_coder import CHECKPOINT_STEPS, LANES, FrequencyTable, decode_block, decode_part, encode_block
from keygraph.llm.repeated_passages import remove_repeated_passages
from keygraph.llm.token_files import read_token_files, token_file_report, write_token_files
from keygraph.llm.url_rules import judge_urls
from keygraph.llm.word_encoder import load_tokenizer

SCHEMA = "doc_id long, text string, id string, slot int"
words_of = re.compile(r"[^\x20\x09-\x0D]+").findall


def made_up_text(seed: int, n: int = 60) -> str:
    """Random syllables; nothing in it means anything."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(["ba", "re", "ti", "no", "ku"], 3)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = made_up_text(1)
    changed = base.replace(base.split()[7], "other", 1)
    texts = [base, changed, base.upper(), "  " + base, None, "", " \n ", "one", "one", "One\ttwo", "one two", made_up_text(2), base + " " + made_up_text(3, 90), "x " * 50]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(0, base, "clash", 1), (None, "no id", "clash", 1), (None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_exact_duplicates(docs):
    rows = [(r["doc_id"], re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "")) for r in docs.collect()]
    got = exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    for doc_id, text in rows:
        group = [i for i, t in rows if t == text]
        first = min((i for i in group if i is not None), default=None)
        assert any(r["doc_id"] == doc_id and r["keep_id"] == first and r["group_size"] == len(group) and r["kept"] == (doc_id == first) for r in got)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len({t for _, t in rows})
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_digest_runs_are_merged_in_order(docs):
    """Every level folds sorted runs: no hash table takes part in the merge."""
    entries = docs.selectExpr("0 slot", "unhex(sha2(text, 256)) digest", "xxhash64(text) check", "struct(doc_id is null missing, doc_id id) least", "1L n")
    plan = merge_runs(entries, fan_in=4, rounds=2)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortAggregate") == 4 and "HashAggregate" not in plan


def test_many_copies_of_one_text(spark):
    """Two thirds of the rows share a text, some more have none."""
    common, near = made_up_text(5, 100), made_up_text(5, 100) + " more"
    rows = [(i, common if i % 3 else (near if i % 2 else None)) for i in range(3000)]
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i if text is None else 1 for i, text in rows}


def all_pairs_components(rows: dict[int, str], size: int) -> dict[int, tuple[int, int]]:
    """``{id: (set size, smallest linked id)}`` by comparing every text with every other."""
    sets = {}
    for i, text in rows.items():
        w = words_of(text.lower())
        sets[i] = {tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    links = [(a, b) for a in rows for b in rows if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    component = {i: i for i in rows}
    for _ in rows:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i]) for i in rows}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, size):
    rows = {r["doc_id"]: r["text"] or "" for r in docs.where("doc_id is not null").collect()}
    got = near_duplicates(docs, shingle_words=size).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == all_pairs_components(rows, size)


def test_near_duplicates_that_pivots_miss(spark, monkeypatch):
    """Chains of texts with a common passage: neighbours are linked, most texts and their pivot are not."""
    monkeypatch.setattr(near_dedup, "PIVOT_ROUNDS", 1)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    monkeypatch.setattr(near_dedup, "STREAMED_TEXTS", 7)
    passage, rows = made_up_text(50, 60), {}
    for chain in range(4):
        words = made_up_text(60 + chain, 150).split()
        for step in range(12):
            rows[(step * 7 + chain * 13) % 48 + 100 * chain] = passage + " " + " ".join(words[6 * step : 6 * step + 60])
    table = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    expected = all_pairs_components(rows, 5)
    assert 1 < len({c for _, c in expected.values()}) < len(rows) / 2
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(table).collect()} == expected


def test_near_duplicates_of_an_empty_table(docs):
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages(docs):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    seen, want = set(), {}
    for r in sorted(unique.collect(), key=lambda r: r["doc_id"]):
        w = words_of(r["text"] or "")
        gone = [False] * len(w)
        for s in range(len(w) - 19):
            if tuple(w[s : s + 20]) in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(tuple(w[s : s + 20]))
        want[r["doc_id"]] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in remove_repeated_passages(unique).collect()} == want
    whole = remove_repeated_passages(docs).where("doc_id = 0 or doc_id is null").collect()
    assert len(whole) == 4 and all(r["n_removed"] == 0 for r in whole)


def test_range_coder_round_trip():
    ids = (np.random.default_rng(0).zipf(1.3, LANES * CHECKPOINT_STEPS + 77) % 500).astype(np.uint32)
    table = FrequencyTable.from_counts(np.bincount(ids, minlength=500))
    for n in (0, 1, LANES + 1, len(ids)):
        assert (decode_block(encode_block(ids[:n], table), table) == ids[:n]).all()
    block = encode_block(ids, table)
    assert (decode_part(block, table, 1) == ids[LANES * CHECKPOINT_STEPS :]).all()
    with pytest.raises(ValueError, match="checksum"):
        decode_block(block | {"crc32": block["crc32"] ^ 1}, table)


def test_token_files(docs, tokenizer_path, spark, scratch):
    library, start, want = load_tokenizer(tokenizer_path), 0, []
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    for r in sorted(named.collect(), key=lambda r: r["doc_id"]):
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        want.append((r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_file_report(named, tokenizer_path).collect()) == want
    empty = write_token_files(named.limit(0), f"{scratch}/empty", tokenizer_path)
    assert read_token_files(spark, empty, library.get_vocab_size()).count() == 0
    with pytest.raises(Exception, match="without an id"):
        write_token_files(docs, f"{scratch}/nulls", tokenizer_path)


def test_encoding_equals_the_library(spark, tokenizer_path):
    library = load_tokenizer(tokenizer_path)
    texts = [None, "", "It's DON'T 3.14!", "Élan, É. İstanbul ΑΣ.", "a<|endoftext|>b", "日本語、中文", "word" * 3000, "é x\x1cw\x85q", made_up_text(5, 3000)]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(None, "a")], "doc_id long, text string")
    encoded = encode_texts(rows, tokenizer_path)
    got = {r["doc_id"]: r for r in decode_ids(encoded, tokenizer_path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[i]["token_ids"], got[i]["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False))


def test_quality_on_held_out_documents(spark):
    rows = [(i, made_up_text(i) if i % 3 else "BUY!! " * 40, "s") for i in range(300)] + [(None, None, "s"), (300, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None), (1, 1)], "doc_id long, quality int")
    got = score_quality(docs, labels).collect()
    assert len(got) == 302 and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] < 300]
    assert held and all((r["score"] >= 0.3) == (r["doc_id"] % 3 > 0) for r in held)
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {1.0}
    assert isotonic_curve(np.arange(3.0), np.array([1, 0, 2]), np.array([2, 2, 2]))[1].tolist() == [0.25, 1.0]


def test_url_rules(spark):
    urls = {"http://A.example.net/en/x?q": ("allow", "example.net/en/"), "http://b.net/": ("block", "net/"), "http://fakenet/": ("allow", None),
            "mailto:x": ("allow", None), None: ("allow", None), "https://example.com/de": ("allow", None), "https://w.example.com/de/#a": ("block", "example.com/de/")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, "http://b.net/"])] + [(1, "http://b.net/")], "page_id long, url string")
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), (None, "block")], "rule string, verdict string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 2
    for i, want in enumerate(urls.values()):
        assert {(r["verdict"], r["rule"]) for r in got if r["page_id"] == i} == {want}
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_main_text(spark):
    page = (
        '<head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies and that is it for the most of you all</div>'
        "<article><h1>A &amp; B</h1><p>The cat sat on\nthe <b>mat</b> and it was a good day for all of them.<p>Short.</article>"
        '<div class="comments"><p>I like that one and it is the best of the bunch, said he.</div><footer>&copy; x</footer><script>"<p>no</p>"</script>'
    )
    want = "A & B\nThe cat sat on the mat and it was a good day for all of them.\nShort."
    assert main_text(page) == want
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "u", "")], "page_id long, url string, html string")
    assert {(r["page_id"], r["text"], r["n_chars"]) for r in extract_main_text(rows).collect()} == {(1, want, len(want)), (2, "", 0), (None, "", 0)}


SENTENCE = "The cat sat on the mat and it was a good day for all of them."
COMMENT = "I like that one and it is the best of the bunch, said he."


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><p>{}</p><div class="comments"><p>{}</p></div></body>',
    '<body class="sidebar"><article><p>{}</p></article><div class="comments"><p>{}</p></div></body>',
    '<div class="content-with-sidebar"><p>{}</p><div class="sidebar"><p>{}</p></div></div>',
    '<div class="sidebar-left"><article><p>{}</p><div class="share"><p>{}</p></div></article></div>',
    '<body><form id="page"><nav><a href="/">Home</a></nav><article><p>{}</p></article><div class="comments"><p>{}</p></div></form></body>',
    '<body><form id="page"><nav><a href="/">Home</a></nav><p>{}</p><form class="search"><p>{}</p></form></form></body>',
    '<article><p>{}</p></article><div class="related"><article><p>{}</p></article></div>',
])
def test_main_text_inside_wrappers(page):
    assert main_text(page.format(SENTENCE, COMMENT)) == SENTENCE


@pytest.mark.parametrize("skipped", [
    '<svg class="icon"/>', "<math/>", "<svg><g><svg/></g></svg>", "<svg><path d='M0'>", "<button>Send", "<select><option>One<option>Two",
    "<button><div>Send</div></button>", "<button>Send<p></p><button>Back</button>", "<svg-icon></svg-icon>",
])
def test_main_text_after_skipped_elements(skipped):
    assert main_text(f"<article>{skipped}<p>{SENTENCE}</p><p>{COMMENT}</p><svg></svg></article>") == f"{SENTENCE}\n{COMMENT}"


def test_main_text_in_other_languages():
    russian = "Кошка сидела на старом ковре у окна и смотрела, как медленно падает первый снег."
    polish = "Kot siedział na starym dywanie przy oknie i patrzył, jak powoli pada pierwszy śnieg."
    for text in (russian, polish):
        page = f"<h1>1</h1><p>{text}</p><p>{text}</p><p>{SENTENCE}</p><footer>{text}</footer>"
        assert main_text(page) == f"1\n{text}\n{text}\n{SENTENCE}"
    keywords = "cheap shoes boots sandals leather summer winter sale discount brand outlet"
    assert main_text(f"<p>{SENTENCE}</p><p>{keywords}</p>") == SENTENCE


def test_benchmark_passages(spark, docs):
    item = made_up_text(9, 30)
    edited = item.split()
    edited[6] = edited[17] = "edited"
    rows = [(100, f"start {item}, end", "", 0), (101, "Start: " + " ".join(edited).upper(), "", 0), (102, " ".join(item.split()[:8]) + " and no more of it", "", 0)]
    both = docs.union(spark.createDataFrame(rows, SCHEMA))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, item)], "item_id long, text string")
    assert sorted(tuple(r) for r in find_benchmark_passages(both, benchmark).collect()) == [(100, 7, 30), (101, 7, 28)]
    assert drop_contaminated(both, benchmark).count() == both.count() - 2
    assert drop_contaminated(both, benchmark.limit(0)).count() == both.count()


def test_benchmark_passages_with_any_three_words_replaced(spark):
    item = [f"w{i}" for i in range(15)]
    edits = [(start, gone) for start in (0, 1) for gone in combinations(range(15), 3)]
    texts = [" ".join(["before"] * start + ["edited" if i in gone else w for i, w in enumerate(item)]) for start, gone in edits]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert sorted(tuple(r) for r in find_benchmark_passages(table, benchmark).collect()) == [(i, 7, 12) for i in range(len(edits))]


def test_short_benchmark_items_with_any_fifth_of_their_words_replaced(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, 15)}
    edits = [(n, gone) for n in items for gone in combinations(range(n), n // 5)]
    texts = ["before " + " ".join("edited" if i in gone else w for i, w in enumerate(items[n])) for n, gone in edits]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    assert sorted(tuple(r) for r in find_benchmark_passages(table, benchmark).collect()) == [(i, n, n - len(gone)) for i, (n, gone) in enumerate(edits)]


def test_preferences(spark):
    # Turns made up for the test.
    shared = [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "well?")]
    rows = [(1, side, *turn) for side in ("chosen", "rejected") for turn in shared] + [(1, "chosen", 3, "assistant", "good"), (1, "rejected", 3, "assistant", None)]
    rows += [rows[0], (2, "chosen", None, None, None), (3, None, 0, "user", "x")]
    got = {r["pair_id"]: r for r in format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert set(got) == {1, 2} and got[1]["prompt_turns"] == 3
    assert got[1]["prompt"] == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\nwell?\n"
    assert [tuple(s) for s in got[1]["chosen"]] == [("<|assistant|>\n", False), ("good\n", True)]
    assert [tuple(s) for s in got[1]["rejected"]] == [("<|assistant|>\n", False), ("\n", True)]
    assert got[2]["rejected"] == [] and len(got[2]["chosen"]) == 2
