"""Token counts and the audits of sources and filters, against plain-Python versions on rows made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations, permutations

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from stockledger.llm import filter_audit, source_audit
from stockledger.llm.pieces import model_path
from stockledger.llm.token_counts import MergeCounter, count_tokens

WORDS = "the The of River stone élan MARKET 漢字 a#b cost. 23 İstanbul moon's quiet harbor ink ÀB".split()


def _documents():
    """``doc_id, text, lang, source`` with copies, nulls, empty and long texts and odd white space."""
    rng, rows = random.Random(3), []
    for i in range(160):
        text = rng.choice([" ", "\n", "\t ", " "]).join(rng.choice(WORDS[: rng.randint(2, 18)]) for _ in range(rng.choice([1, 5, 60, 210])))
        rows.append((i * 5 - 90, text, rng.choice(["en", "en", "de", None, ""]), rng.choice(["x", "x", "y", "z", None])))
    texts = [None, "", " \n", "a" * 5000, "no-space漢字" * 900, "x  y\r\n\r\n  z\0▁ ▁▁b<s>", "🙂 é ﬁ \u0085 q", "  lead", "trail  ", rows[0][1], rows[1][1], rows[1][1]]
    rows += [(2000 + i, t, "fr", "w") for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    """With extra columns of names that the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "k", 2.0) for r in _documents()], "doc_id long, text string, lang string, source string, n int, part string, failed double")


def test_token_counts_equal_the_library(docs):
    library = SentencePieceProcessor(model_file=model_path())
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, MergeCounter.read(model_path())).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t, _, _ in _documents()}


def test_token_counts_of_random_characters():
    library, counter, rng = SentencePieceProcessor(model_file=model_path()), MergeCounter.read(model_path()), random.Random(8)
    for _ in range(3000):
        text = "".join(rng.choice("aabtheinr  s.,\n\r\t(){}=_09é漢🙂▁") for _ in range(rng.randint(0, 60)))
        assert counter.count(text) == len(library.encode(text)), repr(text)


def _share(n, total, terms):
    return 1 + 1_000_000_000 * (n + 5) // (total + 5 * terms)


def test_sources_compared_as_by_hand(docs):
    least, top, langs = 12, 4, {}
    for _, text, lang, source in _documents():
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        langs.setdefault(lang or "", {}).setdefault(source or "", []).append(terms)
    want = set()
    for lang, parts in langs.items():
        in_docs = Counter(t for ds in parts.values() for d in ds for t in set(d))
        kept = [t for t, n in in_docs.items() if n >= least]
        counts = {s: Counter(t for d in ds for t in d if in_docs[t] >= least) for s, ds in parts.items()}
        p = {s: {t: _share(c[t], c.total(), len(kept)) for t in kept} for s, c in counts.items()}
        whole = sum(counts.values(), Counter())
        for s in parts:
            pair = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in parts if o != s]
            term = [(q - p[s][t], t.encode()) for t in kept if counts[s][t] and p[s][t] > (q := _share(whole[t], whole.total(), len(kept)))]
            for kind, found in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                want |= {(lang, s, kind, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    got = source_audit.compare_sources(*source_audit.term_counts(docs, least), top).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want
    assert any(r.lang == "fr" for r in docs.collect()) and {k for _, _, k, *_ in want} == {"pair", "term"}


def test_terms_leave_a_batch_once():
    """However many documents repeat them, with exact numbers."""
    batch = pa.record_batch({"part": ["x", "y", "x", "x"], "text": ["The river the", "river", "a River, a stone", ""]})
    for b in (batch, pa.record_batch({"part": ["z", *batch["part"].to_pylist()], "text": ["cut off", *batch["text"].to_pylist()]}).slice(1)):
        [docs] = source_audit.documents_by_term([b])
        assert {r["term"]: r["docs"] for r in docs.to_pylist() if r["term"]} == {"the": 1, "river": 3, "a": 1, "stone": 1}
        [rows] = source_audit.terms_by_frequency([b])
        found = [(r["part"], r["n"], sorted(filter(None, r["terms"]))) for r in rows.to_pylist()]
        assert sorted(f for f in found if f[2]) == [("x", 1, ["stone"]), ("x", 2, ["a", "river", "the"]), ("y", 1, ["river"])]


def test_small_blocks_give_the_same_distances(docs, monkeypatch):
    groups, counts = source_audit.term_counts(docs, 12)
    whole = {tuple(r) for r in source_audit.compare_sources(groups, counts).collect()}
    monkeypatch.setattr(source_audit, "_BLOCK_CELLS", 5)
    assert {tuple(r) for r in source_audit.compare_sources(groups, counts).collect()} == whole


def test_filters_in_every_order(spark, docs):
    rows = _documents()
    labels = {i: (k % 3 == 0, k % 5 == 0) for k, (i, *_) in enumerate(rows) if k % 4}
    table = spark.createDataFrame([(i, int(g), int(t), "x") for i, (g, t) in labels.items()], "doc_id long, quality int, toxic int, source string")
    first, fails = {}, {}
    for i, text, _, _ in sorted(rows):
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        alone = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), bool(re.search(r"[#$%&*|]", t)), t in first)
        fails[i] = {f for f, x in zip("ABCDE", alone, strict=True) if x}
        first.setdefault(t, i)
    want = {}
    for part in {s or "" for *_, s in rows}:
        own = [i for i, *_, s in rows if (s or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                redundant = sum(f in fails[i] for i in own) - len(gone)
                lost = [sum(labels.get(i, (0, 0))[k] for i in gone) for k in (0, 1)]
                want[part, "".join(order), step] = [len(left), len(gone), redundant, sum(fails[i] == {f} for i in own), *lost]
    sums = Counter()
    for (part, order, step), values in want.items():
        sums[part, order[step - 1]] += values[1]
    got = filter_audit.audit_filters(filter_audit.failed_sets(docs, table)).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:3]: list(tuple(r)[3:]) for r in got} == {k: [*v, sums[k[0], k[1][k[2] - 1]]] for k, v in want.items()}


def test_intervals_cover_each_order_once():
    ranked = ["".join(p) for p in permutations("ABC")]
    covered = Counter((failed, rank) for failed, step, start, end in filter_audit.removal_intervals("ABC") for rank in range(start, end) if failed >> "ABC".index(ranked[rank][step - 1]) & 1)
    assert covered == Counter({(failed, rank): 1 for failed in range(1, 8) for rank in range(6)})


def test_empty_tables(spark, docs):
    none = docs.where("doc_id is null")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert count_tokens(none, MergeCounter.read(model_path())).count() == 0
    assert source_audit.compare_sources(*source_audit.term_counts(none)).count() == 0
    assert filter_audit.audit_filters(filter_audit.failed_sets(none, labels)).count() == 0
