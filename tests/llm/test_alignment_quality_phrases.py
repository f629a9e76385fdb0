"""Token alignment, document quality and collocations against direct computations.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from fundlake.llm import collocations, quality, token_alignment

TEXTS = ["The cat sat on the mat. The cat sat still!", "the cat sat on the mat", "a  b\nc <s> é <|endoftext|> ", "ﬁ ①  x 😀\x00b",
         "▁ changed by the second tokenizer", "", None, " ", "\t  tabs\x1c and　wide  \n spaces ", "the cat sat on the mat"]


@pytest.fixture
def docs(spark):
    rows = [(k, t, None if k % 3 else "en", 1.5) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def aligned_directly(pair, text):
    """Token ids, groups and links of one text, from the bytes of whole-text tokens."""
    a = pair.a.encode(" " + text, add_special_tokens=False).ids if text else []
    b = pair.b.encode(text) if text else []
    if b"".join(pair.b_bytes[k] for k in b) != (" " + text if text else "").encode():
        return [], [], 0, []
    ends_a, ends_b = (np.cumsum([0, *map(len, spelled)]) for spelled in (
        [pair.a_bytes[k] for k in a], [pair.b_bytes[k] for k in b]))
    links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
             if max(ends_a[i], ends_b[j]) < min(ends_a[i + 1], ends_b[j + 1])]
    return a, b, len({*ends_a} & {*ends_b}) - 1, links


@pytest.mark.parametrize("table_pairs", [3, 1000])
def test_alignment_equals_direct_computation(docs, table_pairs):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    pair = token_alignment.TokenizerPair(*files)
    direct = [aligned_directly(pair, t) for t in TEXTS]
    counts = Counter(link for *_, links in direct for link in links)
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    got = {r.doc_id: r for r in token_alignment.align_tokenizers(docs, *files, table_pairs=table_pairs).collect()}
    for k, (a, b, groups, links) in enumerate(direct):
        r = got[k]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), groups, len(links)), TEXTS[k]
        assert r.count_sum == sum(counts[x] for x in links)
        assert r.n_best == sum(counts[x] == best[x[1]] for x in links)
        assert (r.groups_sha256 == "") == (not links)
    assert token_alignment.align_tokenizers(docs.limit(0), *files).count() == 0


def test_worker_forgets_words_that_occur_once(monkeypatch):
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", 50)
    folder = os.environ["TOKENIZER_DIR"]
    pair = token_alignment.TokenizerPair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    texts = [["the fund"], ["the fund"], *([" ".join(f"w{k}x{n}" for n in range(20))] for k in range(4))]
    found = [pair.align_all(t)[0] for t in texts]
    assert " the" in pair.known and " w0x0" not in pair.known and len(pair.known) <= 50
    pair.forget()
    assert [pair.align_all(t)[0] for t in texts] == found


def test_phrase_counts_equal_direct_computation(spark):
    rng = np.random.default_rng(1)
    words = ["New", "york", "city", "a,", "b.", "the\t", "of\n", "É"]
    texts = [" ".join(rng.choice(words, 40, p=[.2, .2, .2, .1, .1, .1, .05, .05])) for _ in range(60)] + [None, "", "  . "]
    rows = [(t, lang) for t in texts for lang in ("en", None)][:100]
    docs = spark.createDataFrame(rows, "text string, lang string")
    want = Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            own = re.findall("[^ \t]+", piece)
            want[lang or "und", 0, ""] += len(own)
            want.update((lang or "und", k, " ".join(own[i:i + k])) for k in range(1, 5) for i in range(len(own) - k + 1))
    want = {k: n for k, n in want.items() if n >= 30 or not k[1]}
    for shards, bits in ((2, 1 << 20), (3, 1 << 7)):  # the second filter is far too small
        found = collocations.frequent_phrases(docs, shards=shards, filter_bits=bits)
        assert {(r.lang, r["size"], r.phrase): r.n for r in found.collect()} == want
    best = collocations.collocations(found, top=1).collect()
    assert len(best) == 2 and all(r["rank"] == 1 and r.score == 2_000_000 * r.a // (r.l + r.r) for r in best)
    assert collocations.collocations(collocations.frequent_phrases(docs.limit(0))).count() == 0


def test_quality_finds_bad_passages_in_held_out_texts(spark):
    rng = np.random.default_rng(2)
    plain = [" ".join("".join(rng.choice(list("abcdeilnorst"), 5)) for _ in range(80 * (1 + k % 4))) + "." for k in range(160)]
    rows = [(k, t + (" BUY NOW!!! $$$" * 20 if k % 2 else ""), int(k % 2 == 0)) for k, t in enumerate(plain)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, good) for k, _, good in rows if k < 120], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((scores[k] >= 0.5) == good for k, _, good in rows if k >= 120)
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    assert quality.train_quality_model(docs, labels.limit(0)) is None
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {0.0}


def test_quality_gradients_equal_finite_differences():
    rng = np.random.default_rng(3)
    bags = [rng.random((n, quality.FEATURES)) for n in (1, 3, 5)]
    target = np.array([0.0, 1.0, 0.0])
    model = quality.fit_quality_model(bags, target, epochs=1)
    weights = [np.asarray(w, float) for w in vars(model).values()]
    x, first = np.concatenate(bags), np.array([0, 1, 4])

    def loss(changed):
        p = quality.QualityModel(*changed).forward(x, first)["p"]
        return -np.log(np.where(target == 1, p, 1 - p)).mean()

    for k, g in enumerate(quality.QualityModel(*weights).gradients(x, first, target)):
        at = np.abs(g).argmax()
        moved = [[w + (j == k) * step * (np.arange(w.size) == at).reshape(w.shape)
                  for j, w in enumerate(weights)] for step in (1e-5, -1e-5)]
        assert np.isclose((loss(moved[0]) - loss(moved[1])) / 2e-5, g.flat[at], rtol=1e-3, atol=1e-9)
