"""Language, toxicity, near duplicates, personal data and quality on small made-up texts."""

import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import jaccard, language, personal_data, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, score string"


def test_languages_of_held_out_documents(spark, sf01, odd_dir):
    known = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang")
    found = language.identify_documents(spark, sf01).where("held_out").join(known, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "the cat and the dog", "en", "x"), (2, "der Hund und die Katze", "de", "x"), (2, "der Hund und die Katze", "de", "x"),
            (3, None, "en", None), (4, "12 !", None, "x"), (None, "", None, None), (5, "the dog " * 20_000, None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r.doc_id, r.text): r.language for r in language.identify(docs, language.train(docs)).collect()}
    assert {found[k].lang for k in ((3, None), (4, "12 !"), (None, ""))} == {"und"}
    assert found[2, rows[1][1]].lang == "de" and found[5, rows[6][1]].lang == "en"
    nothing = language.train(docs.limit(0))
    assert {r.language.lang for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(docs.limit(0), nothing).count() == 0


def test_only_long_texts_are_dropped_as_no_language(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "text", "lang")
    # Made up for this test: two short clean texts, and letters in no order.
    noise = "".join(np.random.default_rng(2).choice(list("абвгдежзиклмнопрстуфхцчшщэюя "), 600))
    made = spark.createDataFrame([(-1, "Von.", None), (-2, "Osrañ.", None), (-3, noise, None), (-4, "12 !", None)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(made), sf01)
    assert {r.doc_id for r in kept.where("doc_id < 0").collect()} == {-1, -2}
    assert kept.where("doc_id >= 0").count() == docs.where(r"text rlike '\\p{L}'").count()
    assert corpus_pipeline.keep_known_languages(spark, made, sf01).count() == 4


def test_toxic_words_are_learned(spark):
    # Made-up labels: texts with the word "grumph" are toxic.
    rows = [(k, f"word{k % 7} word{k % 11} {'Grumph!' if k % 4 == 0 else 'fine'} word{k % 5}", None, "x") for k in range(800)]
    docs = spark.createDataFrame([*rows, (None, None, None, None), (900, "", None, None), (901, "fine " * 50_000, None, None)], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(0, 800, 2)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = toxicity.score_texts(docs, model, into="found").collect()
    assert len(scored) == 803
    for r in scored:
        assert (r.found >= toxicity.TOXIC_SCORE) == ("Grumph" in (r.text or ""))
    assert {r.found for r in toxicity.score_texts(docs, toxicity.train(docs, labels.limit(0)), into="found").collect()} == {0.5}


def brute_force_groups(docs, words, percent):
    sets, group = {}, {i: i for i, _ in docs}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_groups_equal_brute_force(spark):
    base = [f"w{k * k % 97}" for k in range(60)]
    docs = [(k, " ".join(base[: 40 + k % 9] + [f"own{k}"] * (k % 4) + base[50:])) for k in range(60)]
    docs += [(100 + k, f"A  b\tc {k}") for k in range(4)] + [(200, None), (201, ""), (202, " \n"), (203, "one"), (204, "ONE"), (205, "x y " * 9000)]
    frame = spark.createDataFrame([(*d, "en", "x") for d in docs], SCHEMA).repartition(4)
    for words, percent in ((4, 85), (5, 80), (2, 60)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(frame, words, percent).collect()}
        assert found == brute_force_groups(docs, words, percent)


def test_spanning_links_connect_what_all_pairs_connect():
    random = np.random.default_rng(5)
    rarity = np.zeros(jaccard.COUNTERS, np.uint8)
    for size in (2, 3, 40, 150):
        base = random.integers(1, 2**63, 60).astype(np.uint64)
        sets = []
        for _ in range(size):  # near copies with up to 12 elements of their own
            own = random.integers(1, 2**63, random.integers(0, 13)).astype(np.uint64)
            sets.append(np.unique(np.concatenate((base[len(own) :], own))))
        group, expected = np.arange(size), np.arange(size)
        for a, b in jaccard.spanning_links(np.arange(size), sets, rarity, 80):
            assert group[a] != group[b]
            group[group == group[b]] = group[a]
        for a in range(size):
            for b in range(a):
                common = len(np.intersect1d(sets[a], sets[b]))
                if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                    expected[expected == expected[b]] = expected[a]
        assert np.array_equal(group[:, None] == group, expected[:, None] == expected)


def test_samples_never_part_similar_sets_and_part_most_others():
    random = np.random.default_rng(6)
    base = np.unique(random.integers(1, 2**64, 400, dtype=np.uint64))
    for lists in ((2, 60), (60, 2)):
        for _ in range(lists[0]):
            sets = []
            for _ in range(lists[1]):  # from equal to mostly different
                own = random.integers(1, 2**64, random.integers(0, 300), dtype=np.uint64)
                sets.append(np.unique(np.concatenate((base[len(own) :], own))))
            groups = jaccard.possible_groups(np.array([len(s) for s in sets]), [jaccard.sample(s) for s in sets], 80)
            for a in range(len(sets)):
                for b in range(a):
                    common = len(np.intersect1d(sets[a], sets[b]))
                    if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                        assert groups[a] == groups[b]
    strangers = [np.unique(random.integers(1, 2**64, 400, dtype=np.uint64)) for _ in range(20)]
    assert len(set(jaccard.possible_groups(np.full(20, 400), [jaccard.sample(s) for s in strangers], 80))) == 20


def test_similar_groups_of_repeated_and_missing_ids(spark):
    rows = [(7, "same words here", "", ""), (7, "same words here", "", ""), (None, "same words here", "", ""), (None, "alone", "", ""), (9, "Same words here", "", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert Counter((r.doc_id, r.component_id) for r in jaccard.similar_groups(frame).collect()) == {(7, 7): 2, (None, 7): 1, (None, None): 1, (9, 7): 1}
    assert jaccard.similar_groups(frame.limit(0)).count() == 0
    long_text = " ".join(f"w{k}" for k in range(60))
    rows = [(k, f"{long_text} end{k}", "", "") for k in (20, 21, 22, 23)] + [(21, "", "", ""), (23, None, "", "")]
    found = jaccard.similar_groups(spark.createDataFrame(rows, SCHEMA)).where("n_shingles > 0").collect()
    assert Counter(r.component_id for r in found) == {20: 4}


def test_personal_data_is_found_by_place_and_masked(spark):
    # Made-up numbers that pass their checks.
    text = "é +1 (555) 123-4567, x.y@z.com; 1.2.3.4 and 1.2.3.999 4111 1111 1111 1111 DE89 3704 0044 0532 0130 00 call 555-123-4567 or 555-765-4321"
    frame = spark.createDataFrame([(1, text, "", ""), (2, None, None, None), (3, "", "", ""), (4, "1." * 20_000 + "+1" + " " * 50_000, "", "")], SCHEMA)
    found = {r.doc_id: r.personal_data for r in personal_data.find_personal_data(frame).collect()}
    assert [(s.kind, s.text) for s in found[1]] == [
        ("phone", "+1 (555) 123-4567"), ("email", "x.y@z.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
        ("iban", "DE89 3704 0044 0532 0130 00"), ("phone", "555-123-4567"), ("phone", "555-765-4321"),
    ]
    assert all(text[s.start : s.end] == s.text for s in found[1])
    assert found[2] == found[3] == [] and len(found[4]) == 5000
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(personal_data.find_personal_data(frame)).collect()}
    assert masked[1] == "é [PHONE], [EMAIL]; [IP] and 1.2.3.999 [CARD] [IBAN] call [PHONE] or [PHONE]"
    assert masked[2] is None and masked[3] == ""


def test_ibans_end_before_the_next_word_and_secrets_have_any_length(spark):
    # Made-up secret and account numbers that pass their check.
    ibans = ["ES91 2100 0418 4502 0005 1332", "AT34 1904 3002 3457 3202", "DE89370400440532013000"]
    secret = "a1B2" * 3000
    text = f"{ibans[0]} A nombre, {ibans[1]} 2024 {ibans[2]} EUR token: {secret}."
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text, "", "")], SCHEMA)).first().personal_data
    assert [(s.kind, s.text) for s in found] == [*(("iban", i) for i in ibans), ("secret", secret)]


def test_quality_measures(spark):
    line = "the cat sat on the mat and it purred\n"
    rows = [(1, line * 3 + "# end | here", "", ""), (2, None, None, None), (3, " \n ", "", ""), (4, "the é€ of", "", ""), (5, "a b " * 20_000, "", "")]
    found = {r.doc_id: r.measures for r in quality.measure(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].asDict() == {"n_words": 31, "word_chars": 93, "n_symbols": 2, "n_stop_words": 15, "n_lines": 4, "n_dup_lines": 2, "n_repeat_words": 27}
    assert set(found[2].asDict().values()) == set(found[3].asDict().values()) == {0}
    assert (found[4].word_chars, found[4].n_words) == (7, 3)
    assert found[5].n_repeat_words == found[5].n_words == 40_000
    verdicts = quality.measure(spark.createDataFrame(rows, SCHEMA)).select("doc_id", quality.verdict(F.col("measures")).alias("good")).collect()
    assert [r.doc_id for r in verdicts if r.good] == [4]


def test_a_language_of_one_repeated_text_is_learned(spark):
    rows = [(k, "the cat and the dog", "en", "x") for k in range(400)] + [(k, f"der Hund und die Katze {k}", "de", "x") for k in range(400)]
    model = language.train(spark.createDataFrame(rows, SCHEMA), max_texts=40)
    assert model.languages == ["de", "en"] and np.allclose(np.linalg.norm(model.prototypes, axis=1), 1, atol=1e-3)


def test_near_duplicates_go_by_row(spark, sf01):
    words = [f"w{k}" for k in range(60)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "end"]), " ".join(reversed(words))
    # One id for unlike texts, copies without an id, and rows without text.
    rows = [(1, text), (1, other), (2, near), (None, text), (None, other), (None, "alone"), (3, None), (3, None), (4, "")]
    docs = spark.createDataFrame([(k, t, "en", "x") for k, t in rows], SCHEMA)
    kept = Counter(r.text for r in corpus_pipeline.drop_near_duplicates(spark, docs, sf01).collect())
    assert kept[text] + kept[near] == 1 and kept[other] == 1 and kept["alone"] == 1 and kept[None] == 2 and kept[""] == 1
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), sf01).count() == 0
