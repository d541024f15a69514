"""Document operators against direct computations on small invented tables, odd rows included."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablescope.llm import contamination, identifiers, language, mixing, near_copies, near_vectors, quality, repeats, suffix_tree, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
# columns whose names the operators use themselves
CLASHING = ["1 document", "'x' score", "2 text_key", "3 size", "4 class", "string(null) spans"]


def invented(seed: int, words: int, syllables: str = "ba ko li mu ra te so ni du fe") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(syllables.split(), k=pick.randint(1, 4))) for _ in range(words))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "xx", f"s{i % 3}", 0) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Missing, empty, blank, repeated and very long texts, missing ids, and clashing columns."""
    text = invented(1, 60)
    rows = [(1, text, "xx", "a", 0), (1, text, "xx", "a", 0), (2, None, None, None, None), (3, "", "xx", "a", 0), (4, " \n\t ", "xx", "b", 0)]
    rows += [(None, text, "xx", None, 0), (None, None, None, None, None), (5, "7" * 200_000, "xx", "a", 0), (6, invented(2, 30_000), "xx", "a", 0), (7, "é", "xx", "b", 0)]
    return spark.createDataFrame(rows, DOCS).selectExpr("*", *CLASHING)


def test_stages_accept_odd_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(1, 1, 0), (6, 0, 1), (None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, invented(2, 30)), (2, None), (3, "")], "item_id long, text string")
    stages = {
        "toxicity": (lambda d: toxicity.without_toxic(d, labels), 10),
        "near copies": (near_copies.without_near_copies, 8),
        "benchmark": (lambda d: contamination.without_contaminated(d, items), 9),
        "personal data": (identifiers.without_identifiers, 10),
        "repeats": (repeats.without_repeats, 10),
        "mix": (mixing.mixed_documents, None),
    }
    for name, (stage, kept) in stages.items():
        found = stage(odd)
        assert found.columns == odd.columns, name
        assert kept is None or found.count() == kept, name
        assert stage(odd.limit(0)).count() == 0, name


def test_scores_accept_odd_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(1, 1, 0), (6, 0, 1)], "doc_id long, quality int, toxic int")
    for docs in (odd, odd.limit(0)):
        rows, n = docs.select("doc_id", "text"), docs.count()
        assert toxicity.toxicity(rows, toxicity.train(docs, labels)).where("score between 0 and 1").count() == n
        assert quality.quality(rows, quality.train(docs, labels)).where("score between 0 and 1").count() == n
        assert suffix_tree.language_model_scores(rows, docs).where("score < 0 or n_tokens = 1").count() == n
        found = language.languages(rows, language.train(docs)).collect()
        assert len(found) == n
        assert all(r["score"] == 0 for r in found if r["lang_pred"] == "und")


def test_near_copies_equal_brute_force(spark):
    pick, texts = random.Random(3), []
    for group in range(25):
        words = invented(group, pick.choice([3, 40, 120])).split()
        for _ in range(pick.randint(1, 6)):
            copy = [w if pick.random() > 0.02 else "changed" for w in words]
            texts.append(" ".join(copy).title())
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))})
    least = list(range(len(texts)))
    for _ in texts:
        least = [min(least[j] for j, b in enumerate(sets) if 100 * len(a & b) >= 80 * len(a | b)) for a in sets]
    found = {r["doc_id"]: r for r in near_copies.near_copies(table(spark, texts), run=4).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == least
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_a_large_entry_is_one_cluster_in_all_its_parts():
    values = np.random.default_rng(4)
    n = 6_006
    members = pa.array(np.arange(n))
    entry = pa.array(np.full(n, 7))
    code = pa.array(values.integers(-(2**62), 2**62, n))
    signature = pa.array([row.tobytes() for row in values.integers(0, 2**16, (n, near_copies.VALUES)).astype(np.uint16)])
    cases = [
        (near_copies._near_signatures, ["entry", "class", "signature"], [entry, members, signature]),
        (near_vectors._near_codes, ["entry", "node", "code"], [entry, members, code]),
    ]
    for find, names, columns in cases:
        whole = pa.RecordBatch.from_arrays(columns, names)
        # the parts: far above the limit, below it, and a few rows
        parts = iter([whole.slice(0, 5_000), whole.slice(5_000, 1_000), whole.slice(6_000)])
        reached = {0}
        for batch in find(parts):
            for a, b in zip(*(c.to_pylist() for c in batch.columns)):
                assert a in reached  # smaller members come first
                reached.add(b)
        assert len(reached) == n


def test_benchmark_items_are_found_whole_and_edited(spark):
    items = [invented(100 + i, 60) for i in range(5)]
    edited = items[1].split()
    edited[10] = "other"
    texts = [f"{invented(i, 80)} {part} {invented(50 + i, 80)}" for i, part in enumerate([items[0].upper(), " ".join(edited), "", items[2][:90]])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.contaminated_texts(table(spark, texts), benchmark).collect()
    assert sorted((r["item_id"], r["first_word"]) for r in found) == [(0, 80), (1, 80)]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The definition of each kind, with ordinary patterns."""
    spans = []
    for kind, pattern in enumerate(PLAIN.values()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            good = [True, kind == 1 and all(int(p) < 256 for p in m[0].split(".")), 12 <= len(digits) <= 19 and identifiers.luhn(digits), 9 <= len(digits) <= 15][kind]
            spans += [(m.start(), kind, m.end())] * good
    return sorted(spans)


def test_personal_data_equals_plain_patterns():
    assert identifiers.luhn("4111111111111111") and not identifiers.luhn("4111111111111112")
    pick = random.Random(5)
    # invented texts, dense with fragments of addresses and numbers
    parts = ["a@b.c", "@", ".", "1.2.3.4", "+1 (555) 010-2030", "4111 1111 1111 1111", "é", " ", "-", "999", "x_y", "256.1.1.1", "+", "\n", "0"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 12)))
        assert identifiers.personal(text) == plain_spans(text), text


def test_contexts_teach_unseen_identifiers(spark):
    pick = random.Random(6)
    # made-up addresses and member numbers in a telling context, order numbers in others
    texts = [f"{invented(i, 5)} reach me u{i}@mail.example and more" for i in range(60)]
    texts += [f"{invented(i, 5)} reach me MB{pick.randint(10**7, 10**8)} and more" for i in range(2)]
    texts += [f"{invented(i, 4)} part {invented(i, 1)} {pick.randint(10**9, 10**10)}X" for i in range(60)]
    masked = [r["text"] for r in identifiers.without_identifiers(table(spark, texts)).orderBy("doc_id").collect()]
    assert all("<EMAIL>" in t and "@" not in t for t in masked[:60])
    assert all("<ID>" in t for t in masked[60:62])
    assert masked[62:] == texts[62:]


def test_short_values_are_learned(spark):
    # made-up addresses and short member numbers in one context, numbers of another kind elsewhere
    texts = [f"{invented(i, 5)} reach me u{i}@mail.example and more" for i in range(60)]
    texts += [f"so reach me M{i} and" for i in range(5)]
    texts += [f"{invented(i, 4)} {i % 9}X" for i in range(300)]
    masked = [r["text"] for r in identifiers.without_identifiers(table(spark, texts)).orderBy("doc_id").collect()]
    assert masked[60:65] == ["so reach me <ID> and"] * 5
    assert masked[65:] == texts[65:]
    assert identifiers.values(f"first second{' ' * 500}12", [])[0]["context"] == "first second"


def test_toxicity_finds_the_sentence_from_document_labels(spark):
    pick = random.Random(7)
    toxic = [i % 4 == 0 for i in range(400)]
    sentences = [[invented(9 * i + k, 8) for k in range(pick.randint(2, 6))] for i in range(400)]
    for i, own in enumerate(sentences):
        if toxic[i]:
            own[1] += " grobkel"  # an invented insult
    docs = table(spark, [". ".join(own) for own in sentences])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    found = toxicity.toxicity(docs.select("doc_id", "text", F.col("text").alias("whole")), toxicity.train(docs, labels)).collect()
    assert all((r["score"] >= toxicity.TOXIC_FROM) == toxic[r["doc_id"]] for r in found)
    for r in found:
        if toxic[r["doc_id"]]:
            assert any("grobkel" in r["whole"][s["start"] : s["end"]] and "." not in r["whole"][s["start"] : s["end"]] for s in r["sentences"])


def test_languages_and_quality_hold_out_of_sample(spark):
    tongues = {"one": "ba ko li mu ra", "two": "sch ein ung ich ter", "three": "ción lla dos que ñe"}
    rows = [(i, invented(i, 30, tongues[k]), k, "a", 0) for i, k in enumerate(["one", "two", "three"] * 60)]
    rows = [(i, t if i % 5 else t.upper().replace(" ", "!! "), *rest) for i, t, *rest in rows]
    docs = spark.createDataFrame(rows, DOCS)
    found = language.languages(docs.select("lang", "text"), language.train(docs)).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    labels = docs.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    scored = quality.quality(docs.select("doc_id", "text"), quality.train(docs, labels)).collect()
    assert sum((r["score"] >= quality.GOOD_FROM) == (r["doc_id"] % 5 != 0) for r in scored) >= 0.97 * len(scored)


def test_language_model_counts_and_chances(spark):
    texts = [invented(i, 50) for i in range(40)] + ["THE end", None]
    docs = table(spark, texts)
    words = [w for t in texts for w in [*(t or "").lower().split(), None]]
    share = {w: np.log10((words.count(w) + 1) / (len(words) + len(set(words)) + 1)) for w in set(words)}
    for r in suffix_tree.language_model_scores(docs.select("doc_id", "text"), docs).collect():
        own = [*(texts[r["doc_id"]] or "").lower().split(), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), len(own), len(words))
        assert r["base_score"] == pytest.approx(sum(share[w] for w in own))
    tree = suffix_tree.grow(suffix_tree._candidates(suffix_tree.corpus_counts(docs)))
    assert len(tree.step) > 10
    assert np.allclose((10 ** tree.log_chance.astype(float)).sum(1), 1, atol=1e-4)
    row = np.array([*b"bakolimu" * 40, suffix_tree.END, *b"ra"])
    state, chances = int(tree.step[0, suffix_tree.END]), []
    for symbol in row:
        chances.append(tree.log_chance[state, symbol])
        state = tree.step[state, symbol]
    assert np.allclose(suffix_tree.log_chances(tree, row), chances)


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(8)
    centres = draw.standard_normal((30, 64))
    vectors = [(c + draw.standard_normal(64) * s).tolist() for c in centres for s in (0, 0, 0.05, 0.1, 0.13, 0.3)]
    labels = [i % 2 for i in range(30) for _ in range(6)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels) & ~np.eye(len(labels), dtype=bool)
    odd = [(900, None, 1), (901, [0.0] * 64, 1), (902, vectors[0], None), (903, [None, 1.0], 1), (904, [float("nan")] * 64, 1), (905, [], 1), (None, vectors[0], 0)]
    frame = spark.createDataFrame([*zip(range(len(labels)), vectors, labels), *odd], "vec_id long, vector array<double>, label int")
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(frame).collect()}
    # the vectors of the first centre have one more copy, in a row without an id
    right = sum(found[i]["n_links"] == linked[i].sum() for i in range(6, len(labels)))
    assert len(found) == len(labels) + len(odd)
    assert right >= 0.95 * (len(labels) - 6)
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(900, 906))
    assert found[None]["component_id"] == 0 and not found[None]["kept"]


def test_mix_meets_its_targets_and_repeats_exactly(spark):
    docs = table(spark, [invented(i, 10 + i % 50) for i in range(900)])
    mix = lambda d: mixing.mix(mixing.measure(d)).orderBy("doc_id").collect()
    found = mix(docs)
    assert found == mix(docs.repartition(7))
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)
    assert all(r["taken"] <= 3 * r["size"] for r in found)


def test_repeated_passages_stay_where_they_first_occur(spark):
    passage = ". ".join(invented(70 + k, 12) for k in range(5)) + "."
    texts = [f"{invented(i, 9)}. {passage} {invented(20 + i, 9)}." for i in range(4)] + [invented(99, 80)]
    left = [r["text"] for r in repeats.without_repeats(table(spark, texts)).orderBy("doc_id").collect()]
    assert left[0] == texts[0] and left[4] == texts[4]
    assert all(passage not in t and invented(20 + i, 9) in t for i, t in enumerate(left[1:4], 1))


def test_repeated_passages_of_short_lines_go_to_their_last_line(spark):
    short = "\n".join(invented(200 + k, 2) for k in range(12))
    ending = f"{invented(230, 25)}. {invented(231, 25)}. {invented(232, 3)}."
    texts = [f"{invented(240 + i, 9)}.\n{short}\n{invented(250 + i, 9)}.\n{ending}\n{invented(260 + i, 9)}." for i in range(2)]
    left = [r["text"] for r in repeats.without_repeats(table(spark, texts)).orderBy("doc_id").collect()]
    assert left == [texts[0], f"{invented(241, 9)}.\n{invented(251, 9)}.\n{invented(261, 9)}."]


def test_one_long_sentence_is_a_repeated_passage(spark):
    long = f"{invented(270, 25)}."
    texts = [f"{invented(280 + i, 9)}. {long} {invented(290 + i, 9)}." for i in range(2)]
    left = [r["text"] for r in repeats.without_repeats(table(spark, texts)).orderBy("doc_id").collect()]
    assert left == [texts[0], texts[1].replace(f"{long} ", "")]
