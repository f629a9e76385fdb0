"""Text operators against direct computations on small made-up rows.

All texts, addresses, numbers and labels here are invented for the tests.
"""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fundlake.llm import (
    chat_format,
    decontaminate,
    exact_dedup,
    language,
    mixing,
    near_duplicates,
    personal_data,
    repeated_passages,
    toxicity,
    url_filter,
)
from fundlake.llm.tables import SHUFFLE_CLEANUP, staged

DOCS = "doc_id long, text string, lang string, source string, n_words int, score string"


def docs_frame(spark, texts, langs=None):
    """Documents with further columns whose names the operators also use."""
    rows = [(k, t, langs[k] if langs else "en", "a" if k % 3 else None, 1, "own") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts():
    base = words(1, 80)
    near = [*base[:40], "changed", *base[41:]]
    return [" ".join(base), " ".join(near), " ".join(base).replace(" ", "\n", 3), None, "", "one two", "One  two",
            " ".join(words(2, 3000)), "é" * 300, "ab" * 400, " ".join(base)]


def test_chats_read_back_as_written(spark):
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "user", None), (1, 2, "assistant", "a<\\|b"),
             (1, 2, "assistant", "tie"), (2, None, None, "x<"), (2, 1, "a b\n", "<|im_sep|>"), (None, 0, "assistant", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    got = {r["conv_id"]: r for r in chat_format.format_chats(df).select(
        "conv_id", "formatted", chat_format.parse_chats(F.col("formatted")).alias("t"),
        chat_format.loss_text(F.col("segments")).alias("loss")).collect()}
    assert [(t["role"], t["text"]) for t in got[1]["t"]] == [
        ("user", turns[0][3]), ("user", ""), ("assistant", "a<\\|b"), ("assistant", "tie")]
    assert got[1]["loss"] == "a<\\|btie"
    assert [(t["role"], t["text"]) for t in got[2]["t"]] == [("", "x<"), ("a b\n", "<|im_sep|>")]
    assert got[1]["formatted"].count("<|im_start|>") == 2
    assert chat_format.format_chats(df.limit(0)).count() == 0


def test_url_rules_longest_wins(spark):
    urls = ["http://WWW.example.com/en/1", "http://example.com/en/", "http://example.com/en", "https://a.net/fr/x?y",
            "http://x.com", "no address", None, "http://a.org/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, url_filter.DEFAULT_RULES).collect()}
    assert [got[k] for k in range(len(urls))] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/fr/", "block"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert url_filter.judge_urls(pages.limit(0), url_filter.DEFAULT_RULES).count() == 0


def test_url_cascade_is_exact_on_its_universe(spark):
    universe = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("CAST(substring(key, 2) AS INT) % 7 = 0")
    levels = url_filter.build_cascade(listed, universe)
    wrong = universe.where(url_filter.is_listed(F.col("key"), levels) != (F.expr("CAST(substring(key, 2) AS INT) % 7") == 0))
    assert len(levels) > 1 and wrong.count() == 0


def test_exact_groups(spark, odd_texts):
    got = {r["doc_id"]: r for r in exact_dedup.group_copies(docs_frame(spark, odd_texts)).collect()}
    assert {k: r["keep_id"] for k, r in got.items()} == {0: 0, 1: 1, 2: 0, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 0}
    assert got[10]["group_size"] == 3 and not got[10]["kept"] and got[0]["kept"]
    assert exact_dedup.chain_texts([("x", 5, 1), ("y", 2, 1), ("x", 3, 2)]) == [["x", 3, 3], ["y", 2, 1]]


def test_directory_buckets_hold_their_capacity(spark):
    keys = spark.range(3000).select(F.xxhash64("id").alias("key"))
    starts = exact_dedup.bucket_starts(keys, 10)
    loads = [0] * len(starts)
    for row in keys.collect():
        loads[int(starts.searchsorted(row["key"] % 2 ** 64, side="right")) - 1] += 1
    assert max(loads) <= 10 and starts[0] == 0


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    rng, base, texts = random.Random(4), words(5, 60), list(odd_texts)
    for _ in range(40):
        copy = list(base)
        for at in rng.sample(range(60), rng.choice([0, 1, 2, 3])):
            copy[at] = rng.choice(["x", "y", "z"])
        texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    got = {r["doc_id"]: r for r in near_duplicates.group_near_duplicates(docs_frame(spark, texts)).collect()}
    assert [got[k]["component_id"] for k in range(len(texts))] == group
    assert [got[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]


def test_benchmark_windows(spark):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    bench = spark.createDataFrame([(7, item), (8, "only two"), (9, None), (9, "...")], "item_id long, text string")
    texts = [f"start {item.upper()}! end", "not only, two here", "alpha beta gamma", None, ""]
    found = decontaminate.find_contamination(docs_frame(spark, texts), bench).select(
        "doc_id", decontaminate.hit_words(F.col("hits")).alias("hit")).collect()
    assert {r["doc_id"]: r["hit"] for r in found} == {0: 11, 1: 2, 2: 0, 3: 0, 4: 0}


def test_repeated_passages_match_a_direct_search(spark, odd_texts):
    raw = [(t or "").encode() for t in odd_texts]
    size, seen = repeated_passages.PASSAGE_BYTES, {}
    for b in raw:
        for i in range(len(b) - size + 1):
            seen[b[i:i + size]] = seen.get(b[i:i + size], 0) + 1
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated(docs_frame(spark, odd_texts).withColumn("starts", F.lit(1))).collect()}
    for k, b in enumerate(raw):
        gone = {j for i in range(len(b) - size + 1) if seen[b[i:i + size]] > 1 for j in range(i, i + size)}
        assert bytes(got[k]["kept"]) == bytes(x for j, x in enumerate(b) if j not in gone)


def test_passages_repeated_over_long_runs_are_removed_whole(spark):
    shared = " ".join(words(3, 400))
    texts = [f"{' '.join(words(10 + k, 30))} {shared[k:]} {' '.join(words(20 + k, 30))}" for k in range(3)]
    rows = repeated_passages.remove_repeated(docs_frame(spark, texts)).collect()
    assert all(r["n_spans"] == 1 and r["n_removed"] >= len(shared) - r["doc_id"] for r in rows)


def test_staged_rows_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        names = {files.apply(k).getName() for k in range(files.size())}
        return {n for n in names if n.startswith("shuffle_")}

    before, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP)
    rows = staged(spark.range(1000).repartition(4, "id"), "test")
    assert shuffle_files() <= before
    assert rows.count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting


def test_personal_data_formats(spark):
    text = "é a.b@c.example d 1.2.3.4 999.1.1.1 x 4111 1111 1111 1111, 4111111111111112 x +1 (555) 555-0100."
    row = personal_data.find_personal_data(docs_frame(spark, [text, None])).where("doc_id = 0").first()
    assert {k: [s["value"] for s in row[k]] for k in personal_data.KINDS} == {
        "email": ["a.b@c.example"], "ip": ["1.2.3.4"], "card": ["4111 1111 1111 1111"],
        "phone": ["+1 (555) 555-0100"]}
    assert all(text[s["start"]:s["end"]] == s["value"] for k in personal_data.KINDS for s in row[k])


def test_few_places_of_personal_data_do_not_move_the_texts(spark):
    # The tokens are made up for the test.
    docs = docs_frame(spark, [f"note {k} my token = {k:040x} end of the row{k}" for k in range(40)])
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "5000")
    try:
        found = personal_data.find_personal_data(docs)
        assert all(len(r["context"]) == 1 for r in found.collect())
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)


def test_personal_data_found_by_context(spark):
    # All addresses and names here are made up for the test.
    texts = [f"{' '.join(words(k, 3))} write to user{k}@mail.example, {' '.join(words(k + 50, 3))}" for k in range(9)]
    texts += ["é you may write to zork-blue soon", "ask zork-blue or nobody"]
    got = {r["doc_id"]: r["context"] for r in personal_data.find_personal_data(docs_frame(spark, texts)).collect()}
    assert {k: [s["value"] for s in spans] for k, spans in got.items() if spans} == {9: ["zork-blue"], 10: ["zork-blue"]}
    assert all(texts[k][s["start"]:s["end"]] == s["value"] for k, spans in got.items() for s in spans)


def test_found_identifiers_support_new_patterns(spark):
    # All addresses and names here are made up for the test.
    texts = [f"{' '.join(words(k, 3))} write to user{k}@mail.example {' '.join(words(k + 50, 3))}" for k in range(20)]
    names = ["zorkba", "quilfo", "brantu", "veskim"]
    texts += [f"{' '.join(words(k + 100, 3))} write to {name} {' '.join(words(k + 150, 3))}" for k, name in enumerate(names)]
    texts += [f"{' '.join(words(k + 200, 3))} known as {name} {' '.join(words(k + 250, 3))}" for k, name in enumerate([*names, "moltey"])]
    got = personal_data.find_personal_data(docs_frame(spark, texts)).where("doc_id = 28").first()
    assert [s["value"] for s in got["context"]] == ["moltey"]


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(6)
    langs = ["xx" if k % 2 else "yy" for k in range(300)]
    texts = [" ".join("".join(rng.choices("abcde" if lang == "xx" else "vwxyz", k=4)) for _ in range(30)) for lang in langs]
    docs = docs_frame(spark, [*texts, None, "123"], [*langs, None, "xx"])
    model = language.train_language_model(docs.where("doc_id < 200"))
    got = {r["doc_id"]: r for r in language.identify_language(docs, model).collect()}
    assert sum(got[k]["lang_pred"] == langs[k] for k in range(200, 300)) >= 98
    assert got[300]["lang_pred"] == got[301]["lang_pred"] == "und" and got[300]["rejected"]
    labels = spark.createDataFrame([(k, int(k % 2)) for k in range(200)], "doc_id long, toxic int")
    marked = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 1, F.concat("text", F.lit(" nastyword"))).otherwise(F.col("text")))
    scores = toxicity.score_toxicity(marked, toxicity.train_toxicity_model(marked, labels)).collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in scores if 200 <= r["doc_id"] < 300) >= 98


def test_mix_meets_its_target(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").when(
        F.col("id") % 10 < 9, "mid").otherwise(None).alias("source"), F.lit(10).alias("size"))
    mixed = mixing.mix_sources(docs, F.col("size").cast("long"), evenness=None, max_repeats=2.0)
    read = {r["source"]: r for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.max("pass").alias("p")).collect()}
    assert sum(r["n"] for r in read.values()) == pytest.approx(3000, abs=3)
    assert read[None]["n"] == pytest.approx(600, abs=3) and read[None]["p"] == 1
    assert mixing.mix_sources(docs.limit(0), F.col("size").cast("long")).count() == 0


def test_nearly_even_sources_are_read_once(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 7).cast("string").alias("source"),
                                    (F.col("id") % 7 + 60).alias("size"))
    mixed = mixing.mix_sources(docs, F.col("size"))
    assert mixed.count() == mixed.select("doc_id").distinct().count() == 3000
    shares = spark.createDataFrame([(0.7,), (0.2,), (0.1,)], "share double")
    assert 0 < mixing.mixing_exponent(shares, evenness=0.92) < 1


def test_long_keys_show_where_other_secrets_stand(spark):
    # All keys are made up for the test.
    keys = [f"{k:02d}" + "0a1b2c3d4e" * 3 for k in range(9)]
    texts = [f"{' '.join(words(k, 3))} secret is {key} {' '.join(words(k + 50, 3))}" for k, key in enumerate(keys)]
    texts += ["now secret is hunter-two", f"build {'f0' * 20} done"]
    got = {r["doc_id"]: [s["value"] for s in r["context"]]
           for r in personal_data.find_personal_data(docs_frame(spark, texts)).collect()}
    assert got == {**{k: [key] for k, key in enumerate(keys)}, 9: ["hunter-two"], 10: []}
