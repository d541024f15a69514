"""Score texts by a probabilistic suffix tree learned from the corpus.

The tree predicts the next word from the longest stored run of words before it. A run of one or two
words is a candidate if it occurs a few times in the corpus and its shorter suffix is stored, so the
tree grows with the corpus. It is stored if what follows it diverges from what follows its shorter suffix: its prediction, each
occurrence judged by the others, must fit the corpus clearly better. What a context predicts is
smoothed by its suffix's prediction, with as much weight as the context has different followers.

The tree is a table of weights, one for each stored run of words. The score of a text is the sum of
the weights of all runs in it, so scoring is a join and no tree is held in memory. The weights of the
most frequent runs are looked up in a table of bounded size instead.

The last suffix is the empty one, whose predictions are word frequencies. New words are spelled: a
second tree with contexts of up to four bytes, bounded in size, gives the chances of their letters.

A plain word-frequency score with add-one smoothing stands beside it.

A text ends with an end symbol, which is also what precedes each text, and counts as a word.

Defined cases: missing and empty texts are just an end; without any text to learn from, all
symbols are equally likely; repeated rows count each on their own; further columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablescope.llm.common import documents, fold, small_side
from tablescope.llm.tokens import Words, groups, read_words, slices
from tablescope.session import materialise, release_disk

#: Longest context in bytes, least share of all positions that a candidate precedes, least divergence in nats.
CONTEXT, LEAST_SHARE, DIVERGENCE = 4, 1e-4, 12.0
#: Weight of the shorter suffix in a context's prediction, in occurrences.
SMOOTHING = 2.0
#: Longest context in words, least occurrences of a candidate, least gain in nats of a stored one.
WORDS_BEFORE, LEAST_COUNT, LEAST_GAIN = 2, 5, 3.0
#: Runs of words that are looked up without a join, at most.
FREQUENT_RUNS = 1 << 18
#: Places of the filter that spares most lookups of unknown runs; when it fills up, more are made.
FILTER_BITS = 26

END, SYMBOLS, SHIFT = 256, 257, 9
#: Stands for the end symbol among the hashes of words.
END_WORD = 0x51ED270B9F3A6C4D
#: By how many bits the hash of a run is turned when a word is added.
TURN = 21
#: Different counts that a task keeps before it passes them on.
KEPT = 1 << 21
#: Texts whose runs are packed together, at most; a text's place in its pack takes 16 bits.
TEXTS = 2_000
#: Words of the training texts for each share of the runs that are looked up.
LOOKUPS = 1 << 22

_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a slice as one row of symbols with an end after each, and where each begins."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    starts = bounds - bounds[0] + np.arange(len(texts) + 1)
    row = np.full(starts[-1], END, np.int64)
    if bounds[-1] > bounds[0]:
        inner = np.ones(len(row), bool)
        inner[starts[1:] - 1] = False
        row[inner] = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]]
    return row, starts


def _runs(row: np.ndarray) -> np.ndarray:
    """Each symbol with the context before it, packed; the symbol itself is in the lowest bits."""
    before = np.r_[END, row[:-1]]
    packed = row | before << SHIFT
    for back in range(2, CONTEXT + 1):
        # nothing before a text's beginning matters
        before = np.where(before == END, END, np.r_[END, before[:-1]])
        packed |= before << SHIFT * back
    return packed


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.argsort(keys)
    bounds = groups(keys[order])[:-1]
    return keys[order][bounds], np.add.reduceat(counts[order], bounds) if len(bounds) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of words and of symbols in context, added up within each task."""
    kept: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {True: [], False: []}

    def passed(word: bool) -> pa.RecordBatch:
        keys, counts = _summed(kept[word])
        kept[word] = []
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), word)), pa.array(keys), pa.array(counts)], ["word", "key", "n"])

    for batch in batches:
        for _, texts in slices(batch.column("text")):
            words = np.r_[read_words(texts).hashes.view(np.int64), np.full(len(texts), END_WORD)]
            for word, keys in ((True, words), (False, _runs(symbols(texts)[0]))):
                kept[word].append(np.unique(keys, return_counts=True))
                if sum(len(k) for k, _ in kept[word]) > KEPT:
                    kept[word] = [_summed(kept[word])]
                    if len(kept[word][0][0]) > KEPT // 2:
                        yield passed(word)
    for word in kept:
        if kept[word]:
            yield passed(word)


def corpus_counts(texts: DataFrame) -> DataFrame:
    """``word`` (or else a symbol in context), ``key`` and its occurrences ``n`` in all ``texts``."""
    return materialise(texts.select("text").mapInArrow(_count, "word boolean, key long, n long").groupBy("word", "key").agg(F.sum("n").alias("n")))


class Tree(NamedTuple):
    """An automaton whose state is the longest known suffix of what was read."""

    #: Next state and log10 probability, by state and symbol.
    step: np.ndarray
    log_chance: np.ndarray


def _candidates(counts: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By length, the frequent contexts with what follows them: context, symbol, occurrences."""
    runs = counts.where("not word")
    total = runs.agg(F.sum("n")).first()[0] or 0
    suffix = lambda k: F.struct(F.lit(k).alias("length"), F.col("key").bitwiseAND(F.lit((1 << SHIFT * (k + 1)) - 1)).alias("run"))
    each = runs.select("n", F.explode(F.array(*map(suffix, range(CONTEXT + 1)))).alias("at")).groupBy("at.length", "at.run").agg(F.sum("n").alias("n"))
    each = materialise(each.withColumn("context", F.shiftright("run", SHIFT)))
    frequent = each.groupBy("length", "context").agg(F.sum("n").alias("of_context")).where(F.col("of_context") >= LEAST_SHARE * total)
    rows = each.join(small_side(materialise(frequent)), ["length", "context"]).select("length", "run", "n").toArrow()
    length, run, n = (c.to_numpy() for c in rows.columns)
    found = {}
    for k in range(CONTEXT + 1):
        own = np.flatnonzero(length == k)
        own = own[np.argsort(run[own])]
        found[k] = run[own] >> SHIFT, run[own] & (1 << SHIFT) - 1, n[own]
    return found


def grow(candidates: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Tree:
    """Build the automaton from frequent contexts, length by length.

    Beginnings of stored contexts are states too, so that the next state follows from the last.
    """
    states, first, chance, stored = {0: np.zeros(1, np.int64)}, {0: 0}, [], [np.ones(1, bool)]
    context, symbol, n = candidates[0]
    root = np.bincount(symbol, n, SYMBOLS) + 1
    chance.append((root / root.sum())[None])
    suffix = [np.zeros(1, np.int64)]
    for k in range(1, CONTEXT + 1):
        context, symbol, n = candidates[k]
        keys, at = np.unique(context, return_inverse=True)
        first[k] = first[k - 1] + len(states[k - 1])
        states[k] = keys
        shorter = np.searchsorted(states[k - 1], keys & (1 << SHIFT * (k - 1)) - 1)
        seen = np.zeros((len(keys), SYMBOLS), np.float64)
        seen[at, symbol] = n
        total = seen.sum(1, keepdims=True)
        before = chance[k - 1][shorter]
        share = seen / np.maximum(total, 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            divergence = np.where(seen > 0, seen * np.log(share / before), 0).sum(1)
        kept = divergence >= DIVERGENCE
        stored.append(kept)
        chance.append(np.where(kept[:, None], (seen + SMOOTHING * before) / (total + SMOOTHING), before))
        suffix.append(first[k - 1] + shorter)
    # a state is needed if it is stored or begins one that is needed
    needed = [s.copy() for s in stored]
    for k in range(CONTEXT, 1, -1):
        needed[k - 1][np.searchsorted(states[k - 1], states[k][needed[k]] >> SHIFT)] = True
    step, last = np.zeros((first[CONTEXT] + len(states[CONTEXT]), SYMBOLS), np.int32), 0
    for k in range(CONTEXT + 1):
        if k:
            step[first[k] : first[k] + len(states[k])] = step[suffix[k]]
        if k < CONTEXT:
            longer = states[k + 1][needed[k + 1]]
            step[first[k] + np.searchsorted(states[k], longer >> SHIFT), longer & (1 << SHIFT) - 1] = first[k + 1] + np.flatnonzero(needed[k + 1])
    for k in range(1, CONTEXT + 1):  # a text begins after nothing but ends
        begin = sum(END << SHIFT * j for j in range(k))
        at = np.searchsorted(states[k], begin)
        if at < len(states[k]) and states[k][at] == begin and needed[k][at]:
            last = first[k] + at
    step[:, END] = last
    used = np.flatnonzero(np.concatenate(needed))
    number = np.zeros(len(step), np.int32)
    number[used] = np.arange(len(used))
    return Tree(number[step[used]], np.log10(np.concatenate(chance)[used]).astype(np.float32))


def log_chances(tree: Tree, row: np.ndarray) -> np.ndarray:
    """The log10 probability of each symbol.

    The row is cut into many stretches that are read side by side. Each begins a context's length
    earlier, after which its state no longer depends on what came before.
    """
    length = max(64, len(row) // 4096 + 1)
    stretches = -(-len(row) // length)
    padded = np.full(stretches * length + CONTEXT, END, np.int64)
    padded[CONTEXT : CONTEXT + len(row)] = row
    lanes = np.lib.stride_tricks.sliding_window_view(padded, length + CONTEXT)[::length].T.copy()
    step, chance = tree.step.ravel(), tree.log_chance.ravel()
    state, found = np.zeros(stretches, np.int64), np.empty((length, stretches), np.float32)
    for i, symbol in enumerate(lanes):
        at = state * SYMBOLS + symbol
        if i >= CONTEXT:
            found[i - CONTEXT] = chance[at]
        state = step[at].astype(np.int64)
    return found.T.ravel()[: len(row)]


def word_row(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``n`` texts in one row, with an end before and after each text.

    Returns the row, the text of each word, and its place after the text's first end.
    """
    starts = words.of_text + 2 * np.arange(n + 1)
    text = np.repeat(np.arange(n), np.diff(starts))
    place = np.arange(starts[-1]) - starts[text]
    row = np.full(starts[-1], END_WORD, np.uint64)
    row[(place > 0) & (place < np.diff(starts)[text] - 1)] = words.hashes
    return row, text, place


def _longer(runs: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The runs that end at each place of ``row``, from those one word shorter."""
    before = np.r_[np.zeros(1, np.uint64), runs[:-1]]
    return (before << np.uint64(TURN) | before >> np.uint64(64 - TURN)) ^ row


def _with_word(run: Column, word: Column) -> Column:
    """The same for columns; without a run, a word is a run of its own."""
    return F.shiftleft(run, TURN).bitwiseOR(F.shiftrightunsigned(run, 64 - TURN)).bitwiseXOR(word)


def _filter(runs: DataFrame) -> np.ndarray:
    """One bit for each place that a hash of column ``run`` falls on; of the same size whatever ``runs`` holds."""
    place = F.col("run").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    parts = runs.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS - 15, 1 << 12), np.uint8)
    for row in parts.toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _passes(bits: np.ndarray, runs: np.ndarray) -> np.ndarray:
    place = (runs & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _packed(*numbers: np.ndarray) -> pa.Array:
    return pa.array([n.tobytes() for n in numbers], pa.binary())


def _repeated(parts: pa.Table) -> pa.Table:
    """Add up the counts of one share of all runs, and leave out those that occur once."""
    shorter, each, context, n = (np.frombuffer(b"".join(c.to_pylist()), t) for c, t in zip(parts.columns[1:], (np.uint64, np.int32, np.uint64, np.int32), strict=True))
    shorter = np.repeat(shorter, each)
    order = np.lexsort((shorter, context))
    shorter, context = shorter[order], context[order]
    first = np.flatnonzero(np.r_[True, (shorter[1:] != shorter[:-1]) | (context[1:] != context[:-1])])
    n = np.add.reduceat(n[order], first, dtype=np.int64)
    first, n = first[n > 1], n[n > 1]
    return pa.table({"context": context[first].view(np.int64), "shorter": shorter[first].view(np.int64), "n": n})


def followers(texts: DataFrame, contexts: DataFrame, length: int, shares: int) -> DataFrame:
    """Runs of a context of ``length`` words and one more that occur more than once.

    ``context``, ``shorter`` (the run without its first word) and ``n``. Few other contexts than those in
    column ``run`` of ``contexts`` are counted. Runs travel packed, in so many ``shares`` of equal size.
    """
    bits = _filter(contexts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def passed() -> Iterator[pa.RecordBatch]:
            context, shorter = map(np.concatenate, zip(*kept, strict=True))
            kept.clear()
            share = (context * np.uint64(3) + shorter) % np.uint64(shares)
            order = np.lexsort((context, shorter, share))
            context, shorter, share = context[order], shorter[order], share[order]
            first = np.flatnonzero(np.r_[True, (shorter[1:] != shorter[:-1]) | (context[1:] != context[:-1])][: len(order)])
            n = np.diff(np.r_[first, len(order)]).astype(np.int32)
            context, shorter, share = context[first], shorter[first], share[first]
            bounds = groups(share)
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                same = groups(shorter[begin:end])
                columns = shorter[begin:end][same[:-1]], np.diff(same).astype(np.int32), context[begin:end], n[begin:end]
                yield pa.RecordBatch.from_arrays([pa.array([int(share[begin])]), *map(_packed, columns)], ["share", "shorter", "each", "context", "n"])

        for batch in batches:
            for _, part in slices(batch.column("text")):
                row, _, place = word_row(read_words(part), len(part))
                runs = row
                for _ in range(length - 1):
                    runs = _longer(runs, row)
                at = np.flatnonzero(place >= length)
                at = at[_passes(bits, runs[at - 1])]
                kept.append((runs[at - 1], runs[at]))
                if sum(len(k[0]) for k in kept) > KEPT:
                    yield from passed()
        if kept:
            yield from passed()

    found = texts.select("text").mapInArrow(count, "share long, shorter binary, each binary, context binary, n binary")
    return found.groupBy("share").applyInArrow(_repeated, "context long, shorter long, n long")


def run_weights(texts: DataFrame, words: DataFrame, total: int, different: int) -> tuple[DataFrame, DataFrame]:
    """Weights of all words (``key``, ``n``) of the corpus, and of the longer runs that the tree stores.

    Both have ``run``, ``n`` (occurrences), ``known`` (1 for a word), ``base`` and ``score``. A run's score is
    what its last word gains after the others, and what any word loses for standing after the run.
    """
    weight = lambda run, n, score, known=0, base=None: (F.col(run).alias("run"), F.col(n).alias("n"), F.lit(known).alias("known"), (F.lit(0.0) if base is None else base).alias("base"), score.alias("score"))
    single = [words.select(*weight("key", "n", F.log10("n"), 1, F.log10(F.col("n") + 1.0)))]
    longer = []
    # runs with the chance of their last word, and possible contexts with the same run less its first word
    runs = words.select(F.col("key").alias("shorter"), (F.col("n") / (total + different + 1)).alias("before"))
    contexts = words.where(F.col("n") >= LEAST_COUNT).select(F.col("key").alias("run"), "n", F.lit(0).cast("long").alias("suffix"))
    of_context, n, types, every = map(F.col, ("of_context", "n", "types", "every"))
    for length in range(1, WORDS_BEFORE + 1):
        release_disk(texts.sparkSession)
        # one row for each different follower
        same = Window.partitionBy("context")
        after = (
            followers(texts, contexts, length, total // KEPT + 1)
            .join(runs, "shorter")
            .join(contexts.select(F.col("run").alias("context"), F.col("n").alias("of_context"), F.col("suffix").alias("of_suffix")), "context")
            # a word that follows once is no evidence for itself, but for further new followers
            .withColumns({"once": of_context - F.sum("n").over(same), "every": of_context + F.count("*").over(same)})
            .withColumn("types", F.col("once") + every - of_context)
        )
        fit = n * F.log((F.when(n > 2, n - 1).otherwise(0) / F.col("before") + types) / (every - 1))
        new = F.col("once") * F.log(F.greatest(types - 1, F.lit(0.5)) / (every - 1))
        # the word itself is what tells a run from its context
        word = _with_word(F.col("of_suffix"), F.col("shorter"))
        told = after.withColumn("stored", F.sum(fit).over(same) + new >= LEAST_GAIN).where(F.col("stored") | (n >= LEAST_COUNT))
        told = materialise(told.select("context", "of_context", "shorter", "n", "before", "types", "every", "stored", _with_word(F.col("context"), word).alias("run")))
        # the files of these counts are large, and would stay while the weights are summed up
        del after
        release_disk(texts.sparkSession)
        stored = told.where("stored")
        more = n / (types * F.col("before"))
        nodes = stored.select("context", "of_context", "types", "every").distinct()
        (single if length == 1 else longer).append(nodes.select(*weight("context", "of_context", F.log10(types / every))))
        longer.append(stored.select(*weight("run", "n", F.log10(more + 1))))
        # the tree grows from what it stores: a longer context's suffix is a context itself
        contexts = told.where(n >= LEAST_COUNT).join(nodes.select(F.col("context").alias("shorter")), "shorter", "left_semi").select("run", "n", F.col("shorter").alias("suffix"))
        runs = stored.select(F.col("run").alias("shorter"), ((n + types * F.col("before")) / every).alias("before"))
        if length < WORDS_BEFORE:
            contexts = materialise(contexts)
    summed = lambda parts: materialise(reduce(DataFrame.unionAll, parts).groupBy("run").agg(F.max("n").alias("n"), *(F.sum(c).alias(c) for c in ("known", "base", "score"))))
    return summed(single), summed(longer)


class Weights(NamedTuple):
    """The weights of the most frequent runs, sorted by their hashes."""

    runs: np.ndarray
    known: np.ndarray
    base: np.ndarray
    score: np.ndarray


def _frequent(weights: DataFrame) -> tuple[Weights, DataFrame]:
    """As many of the most frequent runs as fit the bound, and the rest."""
    size = F.floor(F.log2("n") * 8)
    held, least = 0, 1 << 20
    for row in weights.groupBy(size.alias("size")).agg(F.count("*").alias("runs")).orderBy(F.desc("size")).collect():
        held += row["runs"]
        if held > FREQUENT_RUNS:
            break
        least = row["size"]
    rows = weights.where(size >= least).select("run", "known", "base", "score").toArrow()
    columns = [c.to_numpy() for c in rows.columns]
    order = np.argsort(columns[0].view(np.uint64))
    return Weights(columns[0].view(np.uint64)[order], *(c[order] for c in columns[1:])), weights.where(size < least)


class _Lookups(NamedTuple):
    """Runs of a batch of texts whose weights the reader doesn't hold, and how a word is spelled if it is unknown."""

    runs: np.ndarray
    spelled: np.ndarray
    #: The text each run stands in, in rising order.
    text: np.ndarray


def _read(tree: Tree, frequent: Weights, bits: np.ndarray, total: int, different: int):
    def read(texts: pa.Array) -> tuple[list[np.ndarray], _Lookups]:
        """Number of words, and of known ones, base score and score of each text, as far as its runs are frequent."""
        columns: list[list[np.ndarray]] = [[np.empty(0)] for _ in range(4)]
        rest = [_Lookups(np.empty(0, np.uint64), np.empty(0, np.float32), np.empty(0, np.int32))]
        for first, part in slices(texts):
            n = len(part)
            letters, starts = symbols(part)
            running = np.r_[0, np.cumsum(log_chances(tree, letters), dtype=float)]
            words = read_words(part)
            row, text, place = word_row(words, n)
            of_word = np.repeat(np.arange(n), np.diff(words.of_text))
            # a new word is spelled by its letters and what ends it
            spelled = np.zeros(len(row))
            last = np.r_[text[1:] != text[:-1], True]
            spelled[(place > 0) & ~last] = running[words.ends + of_word + 1] - running[words.begins + of_word]
            spelled[last] = running[starts[1:]] - running[starts[1:] - 1]
            token = place > 0
            keys, texts_of, new = [row[token]], [text[token]], [(spelled[token] + np.log10(different + 1)).astype(np.float32)]
            runs = row
            for length in range(1, WORDS_BEFORE + 1):
                runs = _longer(runs, row)
                at = np.flatnonzero(place >= length)
                at = at[_passes(bits, runs[at])]
                keys.append(runs[at])
                texts_of.append(text[at])
                new.append(np.zeros(len(at), np.float32))
            key, of, chance = map(np.concatenate, (keys, texts_of, new))
            found, at = np.zeros(len(key), bool), np.zeros(len(key), np.int64)
            if len(frequent.runs):
                at = np.minimum(np.searchsorted(frequent.runs, key), len(frequent.runs) - 1)
                found = frequent.runs[at] == key
            tokens = np.bincount(text[token], minlength=n)
            all_words = tokens * np.log10(total + different + 1)
            known, base, score = (np.bincount(of[found], c[at[found]], n) for c in frequent[1:])
            for column, value in zip(columns, (tokens, known, base - all_words, score - all_words), strict=True):
                column.append(value)
            other = np.flatnonzero(~found)
            other = other[np.argsort(of[other], kind="stable")]
            rest.append(_Lookups(key[other], chance[other], (first + of[other]).astype(np.int32)))
        return list(map(np.concatenate, columns)), _Lookups(*map(np.concatenate, zip(*rest, strict=True)))

    return read


#: Sums of one text, at its place in a pack of texts; or else those of many texts, packed.
_SUMS = "place int, n_tokens long, n_known double, base_score double, score double, places binary, known_sums binary, base_sums binary, score_sums binary"
_ASKED = "places binary, each binary, runs binary, spelled binary"


def _add_weights(asked: pa.Table, weights: pa.Table) -> pa.Table:
    """What the runs of one share add to the scores, one row per pack of texts; rows without runs are passed on."""
    names = ["pack", "document", *(c.split()[0] for c in _SUMS.split(", ")[:5])]
    packs = asked.filter(pc.is_valid(asked["runs"]))
    texts = asked.filter(pc.is_null(asked["runs"])).select(names)
    run = weights["run"].to_numpy()
    order = np.argsort(run)
    run, values = run[order], [weights[c].to_numpy()[order] for c in ("known", "base", "score")]
    added: list[list[bytes]] = [[] for _ in range(4)]
    for places, each, runs, spelled in zip(*(packs[c.split()[0]] for c in _ASKED.split(", ")), strict=True):
        each, runs = np.frombuffer(each.as_buffer(), np.int32), np.frombuffer(runs.as_buffer(), np.int64)
        known, base, score = np.zeros(len(runs)), np.zeros(len(runs)), np.frombuffer(spelled.as_buffer(), np.float32).astype(float)
        if len(run):
            at = np.minimum(np.searchsorted(run, runs), len(run) - 1)
            found = run[at] == runs
            known[found], base[found], score[found] = (v[at[found]] for v in values)
        begins = np.r_[0, np.cumsum(each)[:-1]]
        known, base, score = (np.add.reduceat(c, begins) for c in (known, base, score))
        for column, value in zip(added, (places.as_py(), known.astype(np.int32).tobytes(), base.tobytes(), score.tobytes()), strict=True):
            column.append(value)
    columns = [packs["pack"], *(pa.nulls(len(packs), texts.schema.field(c).type) for c in names[1:]), *(pa.array(c, pa.binary()) for c in added)]
    for name in (c.split()[0] for c in _SUMS.split(", ")[5:]):
        texts = texts.append_column(name, pa.nulls(len(texts), pa.binary()))
    return pa.concat_tables([texts, pa.Table.from_arrays(columns, schema=texts.schema)])


def _text_sums(pack: pa.Table) -> pa.Table:
    """Add up the sums of each text of a pack."""
    texts = pack.filter(pc.is_valid(pack["place"]))
    texts = texts.take(pc.sort_indices(texts["place"]))
    parts = pack.filter(pc.is_null(pack["place"]))
    sums = [texts[c].to_numpy().copy() for c in ("n_known", "base_score", "score")]
    for places, *added in zip(*(parts[c] for c in ("places", "known_sums", "base_sums", "score_sums")), strict=True):
        at = np.frombuffer(places.as_buffer(), np.uint16)
        for total, more, kind in zip(sums, added, (np.int32, np.float64, np.float64), strict=True):
            total[at] += np.frombuffer(more.as_buffer(), kind)
    known, base, score = sums
    return pa.table({"document": texts["document"], "n_tokens": texts["n_tokens"], "n_known": np.rint(known).astype(np.int64), "base_score": base, "score": score})


def language_model_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Replace column ``text`` of ``docs`` by the scores of a model learned from ``training``.

    ``n_tokens``, ``n_known`` (those that occur in the training texts), ``train_tokens``,
    ``base_score`` and ``score``: log10 probabilities of the whole text by word frequencies and by the tree.

    Runs that are not frequent are looked up in shares of about equal size. They travel packed, one row
    for each share and pack of texts, and so do the sums that come back. The texts' own sums go with them.
    """
    counts = corpus_counts(training)
    words = counts.where("word").select("key", "n")
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    single, longer = run_weights(training, words, total, different)
    release_disk(docs.sparkSession)
    frequent, rare = _frequent(single.unionAll(longer))
    read = _read(grow(_candidates(counts)), frequent, _filter(longer), total, different)
    release_disk(docs.sparkSession)
    shares = total // LOOKUPS + 1
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("document"), F.monotonically_increasing_id().alias("row"), "text")
    document = StructType([StructField("document", rows.schema["document"].dataType)])
    pack = StructField("pack", LongType())
    sums = StructType([pack, *document, *StructType.fromDDL(_SUMS)])
    packed = StructType([StructField("share", LongType()), *sums.fields[:7], *StructType.fromDDL(_ASKED)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(first, TEXTS) for b in batches for first in range(0, len(b), TEXTS)):
            row = batch.column("row").to_numpy()
            (tokens, *scores), other = read(batch.column("text"))
            places = np.arange(len(row), dtype=np.int32)
            own = [pa.array(row % shares), pa.array(np.full(len(row), row[0])), batch.column("document"), pa.array(places), pa.array(tokens.astype(np.int64)), *map(pa.array, scores)]
            yield pa.RecordBatch.from_arrays([*own, *(pa.nulls(len(row), pa.binary()) for _ in range(4))], packed.names)
            share = other.runs.view(np.int64) % shares
            order = np.argsort(share, kind="stable")
            bounds = groups(share[order])
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                at = order[begin:end]
                same = groups(other.text[at])
                columns = other.text[at[same[:-1]]].astype(np.uint16), np.diff(same).astype(np.int32), other.runs[at], other.spelled[at]
                empty = [pa.nulls(1, c.type) for c in own[2:]]
                yield pa.RecordBatch.from_arrays([pa.array(share[at[:1]]), pa.array(row[:1]), *empty, *(pa.array([c.tobytes()], pa.binary()) for c in columns)], packed.names)

    asked = rows.mapInArrow(look_up, packed).groupBy("share")
    weights = rare.select(F.pmod("run", F.lit(shares)).alias("share"), "run", "known", "base", "score").groupBy("share")
    found = asked.cogroup(weights).applyInArrow(_add_weights, sums)
    scores = StructType([*document, *StructType.fromDDL("n_tokens long, n_known long, base_score double, score double")])
    summed = found.groupBy("pack").applyInArrow(_text_sums, scores)
    return summed.select("document.*", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document of the corpus is, by a model of six sevenths of them."""
    docs = documents(spark, base_dir)
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = language_model_scores(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.where(~held_out))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
