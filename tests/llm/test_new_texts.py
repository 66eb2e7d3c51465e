"""Fill-in-the-middle, periodic runs and the shingle join, against direct readings of what they promise."""

import hashlib
import random
import re

import numpy as np
import pytest

from geolens.llm import jobs
from geolens.llm.fill_in_middle import restored, with_middle_last
from geolens.llm.periodic_runs import packed, unpacked, with_periodic_runs
from geolens.llm.shingle_join import linked_components

SCHEMA = "doc_id long, text string, n long"
UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def words_of(text):
    return [w.decode() for w in (text or "").encode().split()]


# ---------------------------------------------------------------- fill in the middle


def rearranged(doc_id, text):
    units = UNITS.findall(text or "")
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text or ""
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    draw = random.Random(3)
    fixed = [None, "", " ", "\n\t ", "one", " one", "one ", "é", "a b  c", "x <S> y z", "ends in <", "<P", "字 " * 5000, "word " * 3000 + "\n" * 9000, "y" * 20000]
    return fixed + ["".join(draw.choice(["a", "é", "字", "😀", " ", "\n", "<", "S", ">"]) for _ in range(draw.randint(1, 9000))) for _ in range(60)]


def test_rearranged_texts_equal_a_direct_reading(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    out = with_middle_last(docs)
    rows = out.withColumn("back", restored(out["output"], out["form"])).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == rearranged(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")


# ---------------------------------------------------------------- periodic runs


def runs_of(words, least=12):
    found, n = {}, len(words)
    for p in range(1, n // 2 + 1):
        i = 0
        while i < n - p:
            j = i
            while j < n - p and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(least, 2 * p):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def collapsed(words, runs):
    gone = {i for start, length, p in runs for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic_texts():
    draw = random.Random(5)
    out = [None, "", "  ", "a", "a " * 11, "a " * 12, "a b " * 6, "b " + "a " * 300, "x y z " * 40 + "x", "ab  ab\tab\nab " * 9]
    thue = "a"
    for _ in range(8):
        thue = thue + thue.translate(str.maketrans("ab", "ba"))
    out += [" ".join(thue), " ".join("a" * 5 + "b" + "a" * 6 + "b") + " ", " ".join(("a" * 10 + "b" + "a" * 11 + "b") * 5)]
    for _ in range(150):
        words = []
        while len(words) < draw.choice([20, 80, 400]):
            root = [draw.choice("abc"[: draw.randint(1, 3)]) for _ in range(draw.choice([1, 2, 3, 7, 12, 13, 24, 40, 90]))]
            words += (root * draw.randint(1, 5))[: draw.randint(1, 300)]
        out.append(" ".join(words))
    return out


def test_runs_equal_a_direct_search(spark):
    texts = periodic_texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(10, texts[7], 8)], SCHEMA).repartition(3)
    rows = with_periodic_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = words_of(r.text)
        want = runs_of(words)
        assert [tuple(x) for x in r.runs] == want, r.doc_id
        assert r.collapsed == collapsed(words, want)


def test_a_long_run_is_solved_in_tiles(spark):
    words = ["w"] * 60_000 + [f"v{i % 1500}" for i in range(60_000)]
    row = with_periodic_runs(spark.createDataFrame([(1, " ".join(words), 0)], SCHEMA)).first()
    assert [tuple(x) for x in row.runs] == [(0, 60_000, 1), (60_000, 60_000, 1500)]


# ---------------------------------------------------------------- shingle join


def components_of(rows, threshold=85, width=4):
    sets = {}
    for doc_id, text in rows:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= threshold * (len(sets[a]) + len(sets[b]) - both) and root(a) != root(b):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words))
        draw.choice([lambda: words.__setitem__(at, f"e{draw.randrange(40)}"), lambda: words.pop(at), lambda: words.insert(at, f"e{draw.randrange(40)}")])()
    return words


def families():
    """Near copies of long and short texts, some around the limit, with a passage that many texts share."""
    draw = random.Random(11)
    passage = [f"p{i}" for i in range(40)]
    rows = [None, "", " ", "one", "One", "one two three", "ONE two\tthree", "É é", "é é"]
    for size, copies in ((9, 30), (60, 80), (150, 300), (700, 25), (5000, 6)):
        for _ in range(2):
            first = [f"w{draw.randrange(3000)}" for _ in range(size)]
            rows += [" ".join(edited(draw, first, draw.randrange(1 + size // 25))) for _ in range(copies)] + [" ".join(first)]
    rows += [" ".join([f"q{draw.randrange(9000)}" for _ in range(60)] + passage) for _ in range(200)]
    draw.shuffle(rows)
    return list(enumerate(rows))


def test_components_equal_all_pairs(spark):
    rows = families()
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], SCHEMA).repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in linked_components(docs).collect()}
    assert got == components_of(rows)


def test_low_thresholds_are_refused(spark):
    with pytest.raises(ValueError, match="threshold"):
        linked_components(spark.createDataFrame([], SCHEMA), threshold=0.5)


# ---------------------------------------------------------------- all three


@pytest.mark.parametrize("operator", [with_middle_last, with_periodic_runs, linked_components])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_jobs_return_one_row_per_document(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    n = jobs.table(spark, base, "documents").count()
    docs = jobs.table(spark, base, "documents")
    assert dict(jobs.rearranged_documents(spark, base).dtypes) == {"doc_id": "bigint", "n": "bigint", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint", "output_sha256": "string", "restored_sha256": "string"}
    assert jobs.rearranged_documents(spark, base).count() == jobs.document_periods(docs).count() == jobs.shingle_components(spark, base).count() == n
    assert jobs.shingle_components(spark, base).dtypes == [("doc_id", "bigint"), ("n_shingles", "bigint"), ("component_id", "bigint")]
    assert [t for _, t in jobs.document_periods(docs).dtypes] == ["bigint"] * 6 + ["string"] * 2


def test_tiles_keep_which_words_are_equal():
    for n in (0, 1, 256, 257, 65537):
        words = np.concatenate([np.arange(n), np.arange(n)]).astype("<i4") * 7
        assert unpacked(packed(words)) == [*range(n), *range(n)]
