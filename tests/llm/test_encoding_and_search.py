"""Encoding, rearranging and searching documents, against direct computations on invented texts."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablescope.llm import bpe, infilling, search

SPECIAL = ["", None, "  ", "Don't  go\n\t1234", "İstanbul ΣΑΣ é é", "<|endoftext|>x <|startoftext|>", "aaaaaaa haaaah ------- !!!", "\x00\x1c\x85", "日本語 а", "z" * 3000, "a\n" * 9000]


def invented(seed: int, letters: str, size: int) -> list[str]:
    """Texts made up of random letters."""
    pick = random.Random(seed)
    return ["".join(pick.choices(letters, k=pick.randint(0, size))) for _ in range(150)]


def table(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id\nat all", "x")], "doc_id long, text string, output string")


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def test_ids_and_texts_equal_the_tokenizer_library(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "PIECE", 50)
    monkeypatch.setattr(bpe, "BATCH_WORDS", 100)
    texts = SPECIAL + invented(1, "abcdest éñ'.!?-09\nß漢", 200)
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    ids = vocabulary.encode(pa.array(texts))
    wanted = [reference.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.to_pylist() == wanted
    assert vocabulary.decode(ids).to_pylist() == [reference.decode(i, skip_special_tokens=False) for i in wanted]
    assert vocabulary.decode(pa.array([[320, 10**6, -1], None], pa.list_(pa.int32()))).to_pylist() == ["a</w>", ""]


def test_encoding_in_spark(spark, vocabulary):
    docs = table(spark, SPECIAL)
    ids = docs.select("doc_id", bpe.token_ids(F.col("text"), vocabulary).alias("ids"))
    found = {r["doc_id"]: r["ids"] for r in ids.collect()}
    assert [found[i] for i in range(len(SPECIAL))] == vocabulary.encode(pa.array(SPECIAL)).to_pylist()
    assert ids.limit(0).count() == 0


def rearranged(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if draws[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_equal_a_plain_cut_and_can_be_restored(spark):
    shared = "\n".join(invented(4, "ab é", 90))
    texts = SPECIAL + ["a<P>b", shared, "x" + shared, shared + "\n"] + invented(2, "aé\n\n<P>S漢", 80)
    docs = table(spark, texts)
    made = infilling.rearranged(F.col("text"), F.col("doc_id"))
    rows = docs.select("doc_id", "text", *made).toDF("doc_id", "text", *made._fields)
    found = rows.withColumn("restored", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        assert tuple(row)[2:7] == rearranged(row["doc_id"], row["text"] or "")
        assert row["restored"] == (row["text"] or "")


def terms(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(docs, items, most):
    known = [Counter(terms(t)) for _, t in docs]
    in_all, total = sum(map(bool, known)), sum(c.total() for c in known)
    found = []
    for item, text in items:
        scores = []
        for (doc_id, _), own in zip(docs, known, strict=True):
            length = 75 + 25 * own.total() * in_all // total
            weight = lambda w: math.floor(1000 * math.log((2 * in_all + 2) / (2 * sum(w in c for c in known) + 1)))
            score = sum(weight(w) * (10**9 * own[w] // (1000 * own[w] + 12 * length)) for w in terms(text) if own[w])
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return found


def test_search_equals_scores_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(search, "ITEM_TILE", 2)
    monkeypatch.setattr(search, "BLOCK_TERMS", 12)
    pick = random.Random(5)
    text = lambda n: pick.choice([" ", "-"]).join(pick.choices("Ab ba É x1 co do unseen ok".split(), k=n))
    texts = [text(pick.randint(0, 30)) for _ in range(120)] + [None, "", "ab ab", "Ab AB"] + ["ba co"] * 9
    docs = [*enumerate(texts), (None, "no id\nat all")]
    items = [(i, text(5)) for i in range(7)] + [(7, None), (8, "?"), (9, "ba " * 40), (10, "nowhere")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = search.ranked_documents(table(spark, texts).repartition(3), queries.unionAll(queries.limit(1)), 6)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 6)
    assert search.ranked_documents(table(spark, texts), queries.limit(0)).count() == 0
    assert search.ranked_documents(table(spark, texts).limit(0), queries).count() == 0


def test_large_sums_stay_exact():
    import numpy as np

    weights = np.array([[2**40 + 1, 3, 2**33], [1, 2**34, 5]])
    total = np.zeros_like(weights)
    for first, part in search.exact_parts(weights):
        assert part.sum(1).max() * search.MOST_IMPACT < 2**53
        total[:, first : first + part.shape[1]] += part.astype(np.int64)
    assert (total == weights).all()
