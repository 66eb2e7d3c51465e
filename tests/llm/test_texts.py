"""Operators on single texts, against plain per-text versions. Texts are made up for the tests unless a test says otherwise."""

import collections
import hashlib
import os
import random
import re
import tracemalloc
import zlib
from pydoc_data.topics import topics

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from geolens.llm import packing, quality, suffix_dedup
from geolens.llm.html_tree import blocks
from geolens.llm.html_wrappers import with_main_text
from geolens.llm.packing import complete_bins, pack_documents
from geolens.llm.quality import with_quality
from geolens.llm.suffix_array import suffix_order
from geolens.llm.suffix_dedup import with_kept_bytes, without_repeats
from geolens.llm.token_counts import with_token_counts
from geolens.llm.tokenizing import PieceEncoder, read_tokenizer

SCHEMA = "doc_id long, text string, n_tokens string"
PARTS = [" ", "  ", "\n", "\n\n", "\t", "\u00a0", "The", "don't", "'S", ".", "...", "é", "12", "中文", "<|endoftext|>", "\r\n", "x.y", "e\u0301", "😀", "_", "<|"]


def odd_texts(n=200):
    draw = random.Random(1)
    return [None, "", " ", "one", "same words here again " * 30, "x" * 70_000, *("".join(draw.choices(PARTS, k=draw.randrange(30))) for _ in range(n))]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "kept aside") for i, t in enumerate(texts)], SCHEMA)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_the_tokenizers(spark, name):
    texts = odd_texts()
    rows = with_token_counts(frame(spark, texts), tokenizer_file(name), limit=5).collect()
    plain = Tokenizer.from_file(tokenizer_file(name))
    assert len(rows) == len(texts)
    for r in rows:
        n = len(plain.encode(r.text or "", add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((r.text or "").encode()), n > 5)


def test_quality_statistics(spark):
    for r in with_quality(frame(spark, odd_texts())).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_compression_bands_reject_junk_and_keep_prose(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("etaoinshrdlu", k=draw.randrange(2, 9))) for _ in range(3000)]
    prose = " ".join(draw.choices(words, k=600))
    noise = " ".join("".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(8)) for _ in range(300))
    stutter = " ".join(f"{w} " * 4 for w in words[:200])
    got = {r.doc_id: (r.base_failed, r.kept) for r in with_quality(frame(spark, [prose, noise, stutter])).collect()}
    assert got[0] == (False, True) and got[1] == (False, False) and got[2] == (False, False)


def test_long_numbers_and_filled_in_forms_are_rejected(spark):
    """Hexadecimal numbers, and one sentence over and over with other names in it, all made up for the test."""
    draw = random.Random(4)
    number = lambda: "".join(draw.choices("0123456789abcdef", k=8))
    numbers = " ".join(number() for _ in range(6000))
    form = "\n".join(f"Dear {number()[:5]}, your {number()[:4]} order {number()[:6]} has {number()[:3]} been sent to {number()[:5]} today." for _ in range(60))
    got = [(r.base_failed, r.kept) for r in with_quality(frame(spark, [numbers, form, None, ""])).orderBy("doc_id").collect()]
    assert got == [(False, False), (False, False), (True, False), (True, False)]


def test_limits_rise_with_the_length():
    assert all(sorted(limits) == list(limits) and len(limits) == len(quality.LENGTHS) for limits in (quality.GREATEST, quality.LEAST, quality.LEAST_WIDE))


def test_long_real_prose_is_kept(spark):
    """Chapters of Python's manual."""
    texts = [topics[k] for k in ("compound", "debugger", "formatstrings", "specialnames")]
    assert all(r.kept for r in with_quality(frame(spark, texts)).collect())


def test_suffix_order_of_random_strings():
    draw = random.Random(3)
    for _ in range(300):
        text = [draw.randint(1, draw.choice([1, 2, 250])) for _ in range(draw.randrange(50))]
        assert suffix_order(np.array(text, np.int64), 10**6).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        depth = draw.choice([1, 3, 10])
        assert [text[i : i + depth] for i in suffix_order(np.array(text, np.int64), depth)] == sorted(text[i : i + depth] for i in range(len(text)))


def test_repeated_passages(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 2000)
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randrange(2, 7))) for _ in range(400)]
    shared = [" ".join(draw.choices(words, k=25)) for _ in range(4)]
    texts = [None, "", "short", "ab" * 300, "ab" * 40]
    texts += [" ".join([*draw.choices(words, k=20), *draw.sample(shared, draw.randrange(3)), *draw.choices(words, k=20)]) for _ in range(80)]
    texts += texts[10:14]
    seen: set[bytes] = set()
    got = {r.doc_id: r for r in with_kept_bytes(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, passage in enumerate(own):
            if passage in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        assert (bytes(got[i].kept), got[i].n_removed, got[i].n_spans) == (kept, sum(gone), spans)
    assert without_repeats(frame(spark, texts)).columns == ["doc_id", "text", "n_tokens"]
    assert with_kept_bytes(frame(spark, texts).limit(0)).count() == 0


def test_cut_texts_take_one_python_worker(spark):
    shared = "".join(random.Random(3).choices("abcdéfgh ", k=90))
    docs = frame(spark, [None, "", shared, "before " + shared + " behind", shared, "no copy of anything"])
    cut = without_repeats(docs)
    assert {r.doc_id: r.text for r in cut.collect()} == {0: None, 1: "", 2: shared, 3: "before  behind", 4: "", 5: "no copy of anything"}
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_a_shared_passage_travels_once_per_slice():
    draw = random.Random(8)
    shared = "".join(draw.choices("abcdefgh ", k=300))
    texts = ["".join(draw.choices("ijklmnop ", k=100)) + shared for _ in range(500)]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.arange(501) * 400
    start, length, key, _ = suffix_dedup.fragments(data, offsets, None)
    doc = 1000 - np.searchsorted(offsets, start, side="right")
    held = suffix_dedup.held_whole(data, start, length, key, doc)
    inside = (start % 400 >= 100) & (start % 400 < 300)
    assert (doc[inside & ~held] == doc.min()).mean() > 0.5 and not held[doc == doc.min()].any()


def test_finding_fragments_takes_little_memory():
    data = np.random.default_rng(4).integers(97, 123, 2 << 20, np.uint8)
    offsets = np.array([0, 0, 30, 90_000, 90_000, len(data)])
    tracemalloc.start()
    start, length, key, place = suffix_dedup.fragments(data, offsets, None)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 14 * len(data)
    covered = np.concatenate([np.arange(a, a + n - suffix_dedup.LENGTH + 1) for a, n in zip(start, length, strict=True)])
    assert np.array_equal(covered, np.r_[30 : 90_000 - suffix_dedup.LENGTH + 1, 90_000 : len(data) - suffix_dedup.LENGTH + 1])
    assert np.array_equal(key, suffix_dedup.keys_at(data, start + place) >> np.uint64(7))
    text = suffix_dedup.gathered(data, start, length)
    assert text.tobytes() == b"".join(data[a : a + n].tobytes() for a, n in zip(start, length, strict=True))


def test_each_slice_sends_text_to_few_parts():
    assert suffix_dedup.part_count(0) == 1
    assert suffix_dedup.part_count(10 << 20) == 10
    # 10 GB, of which each part would get less than 2 KB from a slice if it stood for 1 MB.
    assert suffix_dedup.part_count(10 << 30) <= 1280


def test_fragments_sorted_in_turns_give_the_same_ranges(monkeypatch):
    draw = random.Random(9)
    shared = ["".join(draw.choices("abcdefgh ", k=120)) for _ in range(30)]
    texts = ["".join(draw.choices("ijklmnop ", k=80)) + "".join(draw.sample(shared, 3)) for _ in range(60)]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.arange(61) * 440
    at, length, _, place = suffix_dedup.fragments(data, offsets, None)
    doc = np.searchsorted(offsets, at, side="right") - 1
    text, start = suffix_dedup.gathered(data, at, length), at - offsets[doc]
    found, turns = [], []
    for size in (1 << 30, 2000):
        monkeypatch.setattr(suffix_dedup, "SORTED_BYTES", size)
        sets = list(suffix_dedup.shared_fragments(text, length, place, doc))
        own = [suffix_dedup.repeats(text, *(x[i] for x in (np.cumsum(length) - length, length, start, doc))) for i in sets]
        found.append(sorted(r for ranges in own for r in zip(*(x.tolist() for x in ranges), strict=True)))
        turns.append(len(sets))
    assert found[0] == found[1] and len(found[0]) > 60
    assert turns[0] == 1 and turns[1] > 5


def test_packing_round_trip(spark):
    texts = odd_texts(60)
    rows = pack_documents(frame(spark, texts), tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=64).collect()
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert own == [(p, s, len(ids[s : s + 64]), zlib.crc32(ids[s : s + 64])) for p, s in enumerate(range(0, len(ids), 64))]
    by = collections.defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    for places in by.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_bin_completion_finds_the_fewest_bins():
    def fewest(sizes, capacity, bins=()):
        if not sizes:
            return len(bins)
        options = {b: k for k, b in enumerate(bins) if b + sizes[0] <= capacity}
        found = [fewest(sizes[1:], capacity, (*bins[:k], b + sizes[0], *bins[k + 1 :])) for b, k in options.items()]
        return min([*found, fewest(sizes[1:], capacity, (*bins, sizes[0]))])

    draw = random.Random(5)
    for _ in range(60):
        sizes = sorted((draw.randint(1, 60) for _ in range(draw.randrange(1, 9))), reverse=True)
        assert len(complete_bins(sizes, 100)) == fewest(sizes, 100)
    assert len(packing.best_fit([60, 50, 50, 40], 100)) == 2


PAGE = """<!DOCTYPE html><html><head><title>t</title></head><body class="with-sidebar"><header>Site</header><nav><li>menu</nav>
<div id="cookieNotice">We use cookies</div><main><article class="post"><h1>A &amp; B</h1><p>x  y<p>z<br>q <b>w</b>e</p>
<div class="ad-box">buy</div><form>f<input></form><table><tr><td>1<td>2</table><section class="comments"><p>nice</p></section>
<script>var a="</p>"</script></article><aside>s</aside></main><footer>f</footer>"""


def test_main_text_of_pages(spark):
    rows = [(1, "http://a.example/1", PAGE), (2, "http://a.example/2", PAGE.replace("<h1>", "<p>lead</p><h1>")), (3, None, None), (4, "http://b.example", ""), (5, "http://b.example", "plain <i>text</i>")]
    got = {r.page_id: (r.text, r.n_chars) for r in with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    body = "A & B\nx y\nz q we\n1\n2"
    assert got == {1: (body, len(body)), 2: ("lead\n" + body, len(body) + 5), 3: ("", 0), 4: ("", 0), 5: ("plain text", 10)}
    assert [text for _, text, _ in blocks("<p>a&lt;<!-- x --><p>b") if text] == ["a<", "b"]


def page_texts(spark, pages):
    rows = [(k, "http://a.example/", page) for k, page in enumerate(pages)]
    return [r.text for r in with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_all_parts_of_an_article_are_joined(spark):
    page = "<body><nav>m</nav><div class='post lead'><p>Lead {0}</p></div><div class=ad>buy</div><div class='post body'><p>Body {0}</p></div></body>"
    assert page_texts(spark, [page.format(k) for k in range(3)]) == [f"Lead {k}\nBody {k}" for k in range(3)]


def test_a_form_around_the_whole_page_is_no_aside(spark):
    page = "<body><form id=f1><div class=menu>m</div><div class=content><p>All the text of page {0}</p><form><input>Send</form></div></form></body>"
    assert page_texts(spark, [page.format(k) for k in range(3)])[1] == "All the text of page 1"
    assert page_texts(spark, ["<body><form><h1>All</h1><p>of it</p></form>"]) == ["All\nof it"]


def test_stray_quotes_end_with_their_tag():
    assert [text for _, text, _ in blocks("""<p title="5" screen">a</p><p title='>' x=a"b>c<p title = ">">d<p class="e>f""") if text] == ["a", "c", "d", "f"]


def test_text_of_the_template_is_told_by_other_pages(spark):
    page = "<body><div class=x1><p>Welcome to our pages</p></div><div class=x2><h1>Title {0}</h1><p>Text {0}</p></div><div class=x3>All rights reserved</div></body>"
    assert page_texts(spark, [page.format(k) for k in range(3)]) == [f"Title {k}\nText {k}" for k in range(3)]
    alone = "Welcome to our pages\nTitle 7\nText 7\nAll rights reserved"
    assert page_texts(spark, [page.format(7)]) == [alone] and page_texts(spark, [page.format(7)] * 2) == [alone] * 2
    boxes = "<body><div class='content x'>Fixed words</div><div class='content y'>Words {0}</div></body>"
    assert page_texts(spark, [boxes.format(k) for k in range(3)]) == [f"Words {k}" for k in range(3)]


def test_digest_is_of_kept_bytes(spark):
    row = with_kept_bytes(frame(spark, ["é" * 10])).first()
    assert hashlib.sha256(bytes(row.kept)).hexdigest() == hashlib.sha256("é".encode() * 10).hexdigest()


def test_the_tokenizer_gets_few_texts_at_once():
    coder, sizes = PieceEncoder(read_tokenizer(tokenizer_file("word_bpe_49k.json"))), []
    whole = coder.tokenizer

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return whole.encode_batch_fast(texts, **options)

    coder.tokenizer = Counted()
    text = " ".join(f"w{i}x" for i in range(10_000))
    (ids,) = coder.encode(pa.array([text]))
    assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
    assert len(sizes) > 1 and max(sizes) <= 4096
