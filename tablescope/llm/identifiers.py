"""Find personal data in texts: by form, and by the contexts that the corpus itself teaches.

Addresses, card and phone numbers are found by their form. They are also seeds: each identifier
and the two words before it make a link of a graph between contexts and values. Spark scores the
graph in rounds. A context counts if at least three known identifiers stand in it and nearly all
that stands there is known, clearly more than elsewhere; a value counts if it mostly stands in such
contexts, and is then known itself in the next round. Values found like this, such as customer
numbers after "my account number", are marked as ``id`` wherever they stand.

All searches take time in proportion to a text's length, whatever it holds.

Defined cases: missing and empty texts hold nothing; repeated rows are treated alike; further
columns don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablescope.llm.common import documents, per_text, small_side, text_key
from tablescope.session import materialise

#: Kinds in the order in which spans that begin together are listed.
KINDS = ("email", "ip", "card", "phone", "id")

#: A context is trusted if so many different known values stand in it, with such a share of all.
SUPPORT, TRUST = 3, 0.9
#: Standard errors by which the share must exceed that of known values anywhere.
SURPRISE = 4.0

_LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words that hold a digit may be values.
_NUMBERED = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
_TRIM = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for found in _DOMAIN.finditer(text):
        at = found.start()
        begin = free + len(text[free:at].rstrip(_LOCAL))
        if begin < at:
            yield begin, found.end()
            free = found.end()
        else:
            free = max(free, at)


def personal(text: str) -> list[tuple[int, int, int]]:
    """All spans that have the form of personal data: start, number of the kind, end."""
    spans = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    for found in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found[0].split("."))):
            spans.append((found.start(), 1, found.end()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 12:
            digits = found[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((found.start(), 2, found.end()))
    for found in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGIT.sub("", found[0])) <= 15:
            spans.append((found.start(), 3, found.end()))
    return sorted(spans)


def _context(text: str, start: int) -> str | None:
    """The two words before a place, in lower case."""
    width, before = 60, text[max(0, start - 60) : start].split()
    while len(before) < 3 and width < start:  # the first of them may be cut
        width *= 4
        before = text[max(0, start - width) : start].split()
    before = [w.lower() for w in before]
    return " ".join(w.strip(_TRIM) for w in before[-2:]) if len(before) > 1 else None


def values(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Known identifiers and other values with digits, each with its context."""
    found = [{"start": a, "end": b, "known": True, "value": text[a:b], "context": _context(text, a)} for a, _, b in known]
    taken = iter([*known, (len(text) + 1, 0, len(text) + 1)])
    a, _, b = next(taken)
    for word in _NUMBERED.finditer(text):
        value = word[0]
        start = word.start() + len(value) - len(value.lstrip(_TRIM))
        end = word.end() - len(value) + len(value.rstrip(_TRIM))
        while b <= start:
            a, _, b = next(taken)
        if end <= a:
            found.append({"start": start, "end": end, "known": False, "value": text[start:end], "context": _context(text, start)})
    return found


_SPANS = "array<struct<start:int,kind:int,end:int>>"
_VALUES = "array<struct<start:int,end:int,known:boolean,value:string,context:string>>"


def _read_values(texts: pa.Array) -> list[pa.Array]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_()), ("value", pa.string()), ("context", pa.string())]))
    return [pa.array([values(t, personal(t)) for t in (text.as_py() or "" for text in texts)], kind)]


def _read_base(texts: pa.Array) -> list[pa.Array]:
    found = [[{"start": a, "kind": k, "end": b} for a, k, b in personal(text.as_py() or "")] for text in texts]
    return [pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])))]


def learned_values(found: DataFrame) -> DataFrame:
    """The values that contexts give away, from ``value``, ``context`` and ``known`` of each place in the corpus."""
    links = materialise(found.groupBy("value", "context").agg(F.count("*").alias("n"), F.max("known").alias("known")))
    total, known = links.agg(F.sum("n"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0))).first()
    usual = (known or 0) / (total or 1)
    places = links.where("not known").groupBy("value").agg(F.sum("n").alias("places"))
    learned, before = None, 0
    while True:  # what is learned only grows, so the search ends
        now = links
        if learned is not None:
            now = links.join(small_side(learned), "value", "left").withColumn("known", F.col("known") | F.col("learned").isNotNull())
        share = F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)) / F.sum("n")
        surprise = (F.col("share") - usual) * F.sqrt("n") / max((usual * (1 - usual)) ** 0.5, 1e-9)
        trusted = (
            now.where("context is not null")
            .groupBy("context")
            .agg(share.alias("share"), F.sum("n").alias("n"), F.count_if("known").alias("support"))
            .where((F.col("support") >= SUPPORT) & (F.col("share") >= TRUST) & (surprise >= SURPRISE))
            .select("context", "share")
        )
        trusted = small_side(materialise(trusted))
        learned = (
            links.where("context is not null and not known")
            .join(trusted, "context")
            .groupBy("value")
            .agg(F.sum(F.col("n") * F.col("share")).alias("trusted"))
            .join(places, "value")
            .where(F.col("trusted") >= F.col("places") * TRUST * TRUST)
            .select("value", F.lit(True).alias("learned"))
        )
        learned = materialise(learned)
        after = learned.count()
        if after == before:
            return learned
        before = after


def learned_spans(docs: DataFrame) -> DataFrame:
    """Where learned values stand: ``of_text``, the key of a text, and its ``learned`` spans."""
    texts = docs.where("text is not null").select(text_key(F.col("text")).alias("of_text"), "text")
    places = per_text(texts, _read_values, f"found {_VALUES}").select("of_text", F.explode("found").alias("at"))
    context = F.when(F.col("at.context").isNotNull(), F.xxhash64("at.context"))
    places = materialise(places.select("of_text", "at.start", "at.end", "at.known", F.xxhash64("at.value").alias("value"), context.alias("context")))
    span = F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")
    found = places.where("not known").join(small_side(learned_values(places)), "value")
    return materialise(found.groupBy("of_text").agg(F.collect_set(span).alias("learned")))


def _with_learned(rows: DataFrame) -> DataFrame:
    return rows.join(small_side(learned_spans(rows)), text_key(F.col("text")) == F.col("of_text"), "left").drop("of_text")


def _mask(texts: pa.Array, learned: pa.Array) -> pa.Array:
    masked = []
    for text, more in zip(texts, learned.to_pylist(), strict=True):
        text, free, parts = text.as_py(), 0, []
        for start, kind, end in sorted([*personal(text or ""), *((s["start"], s["kind"], s["end"]) for s in more or ())]):
            if start >= free:  # of spans that overlap, the first covers both
                parts += [text[free:start], f"<{KINDS[kind].upper()}>"]
            free = max(free, end)
        masked.append(text and "".join([*parts, text[free:]]))
    return pa.array(masked, pa.string())


def without_identifiers(docs: DataFrame) -> DataFrame:
    """All documents with all their columns; personal data give way to their kind, as in ``<EMAIL>``."""
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("document"), "text")
    mask = F.arrow_udf(_mask, StringType())  # only text and spans leave the JVM
    masked = _with_learned(rows).withColumn("text", mask("text", "learned"))
    return masked.select(*("text" if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """The personal data in every document of the corpus, as spans of characters."""
    found = per_text(_with_learned(documents(spark, base_dir).select("doc_id", "text")), _read_base, f"base {_SPANS}")
    spans = F.array_sort(F.concat("base", F.coalesce("learned", F.array().cast(_SPANS))))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda each: F.array_join(F.transform(each, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{KINDS[kind]}") for kind in range(4)),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
