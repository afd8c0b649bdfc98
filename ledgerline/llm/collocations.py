"""Phrases whose words occur together more often than apart, per language.

Counting follows the stripes pattern: a prefix of up to three words keys a
counter of the words that follow it, and stripes of one prefix are merged
element by element.  The merged stripes answer everything that a phrase's
score needs: the entry of its last word is its frequency, the entries of its
parts are in the stripes of shorter prefixes, and the largest entry of its own
stripe tells whether one longer phrase takes its place.

Each task counts a few megabytes of text at a time in arrays and sends the
stripes on in slices, spread by prefix and next word, so that the long stripe
of a common word is merged by many tasks.  A second pass over the texts counts
phrases of three words and more, and only those whose neighbouring words are
frequent pairs: all others are too rare to matter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import written
from ledgerline.operators.lookups import broadcast_if_small

# Bytes of text that a task counts at once, and that one merging group gets the stripes of.
PORTION_BYTES = 4 << 20
GROUP_BYTES = 8 << 20
# Frequent pairs sent to all tasks; if there are more, the second pass counts every phrase.
MAX_PAIRS = 1_000_000

# Characters that end a piece become full stops, tabs become spaces.
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
PLAIN = bytes.maketrans(PIECE_ENDS + b"\t", b"." * len(PIECE_ENDS) + b" ")

SLICES = "lang string, slice int, prefixes string, widths binary, nexts string, counts binary"
PHRASES = "lang string, phrase string, frequency long"


class _WordIds(dict):
    """Numbers words from 1 as they come; 0 is the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class FrequentPairs:
    """Words and neighbours that a phrase of one language may consist of."""

    def __init__(self, pairs: list[str]):
        split = [pair.encode().split(b" ") for pair in pairs]
        self.ids = {b".": 0}
        for word in (w for pair in split for w in pair):
            self.ids.setdefault(word, len(self.ids))
        self.codes = np.unique([self.ids[a] * len(self.ids) + self.ids[b] for a, b in split])


def _phrases_at(ids: np.ndarray, length: int, joined: np.ndarray) -> np.ndarray:
    """Where phrases of ``length`` words start; ``joined`` tells which neighbours may stand together."""
    n = max(0, len(ids) - length + 1)
    starts = ids[:n] > 0
    for i in range(length - 1):
        starts = starts & joined[i : i + n]
    return np.flatnonzero(starts)


def _slices(text: bytes, lengths: range, n_slices: int, frequent: FrequentPairs | None) -> Iterator[dict]:
    """Stripes of all phrases of the given lengths in one text, cut into slices."""
    tokens = text.lower().translate(PLAIN).replace(b".", b" . ").split()
    if frequent:
        known = frequent.ids
        ids = np.fromiter((known.get(t, 0) for t in tokens), np.int64, len(tokens))
    else:
        known = _WordIds({b".": 0})
        ids = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
    words, size = list(known), len(known)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, size)
    joined = (ids[:-1] > 0) & (ids[1:] > 0)
    if frequent:
        joined &= np.isin(ids[:-1] * size + ids[1:], frequent.codes)

    for length in lengths:
        at = _phrases_at(ids, length, joined)
        if not at.size:
            continue
        prefix = np.zeros(len(at), np.int64)
        for i in range(length - 1):
            # Renumbering keeps the code of a long prefix within 64 bits.
            prefix = np.unique(prefix * size + ids[at + i], return_inverse=True)[1]
        _, first, counts = np.unique(prefix * size + ids[at + length - 1], return_index=True, return_counts=True)
        prefix, at = prefix[first], at[first]
        mixed = np.zeros(len(at), np.uint64)
        for i in range(length):
            mixed = (mixed ^ hashes[ids[at + i]]) * np.uint64(0x9E3779B97F4A7C15)
        slice_of = ((mixed >> np.uint64(32)) % np.uint64(n_slices)).astype(np.int64)
        order = np.argsort(slice_of, kind="stable")
        bounds = np.searchsorted(slice_of[order], np.arange(n_slices + 1))
        for number in range(n_slices):
            mine = order[bounds[number] : bounds[number + 1]]
            if not mine.size:
                continue
            new = np.flatnonzero(np.r_[True, prefix[mine[1:]] != prefix[mine[:-1]]])
            starts = at[mine[new]]
            yield {
                "slice": number,
                "prefixes": b" ".join(
                    map(b"\t".join, zip(*([words[w] for w in ids[starts + i].tolist()] for i in range(length - 1))))
                ),
                "widths": np.diff(np.r_[new, len(mine)]).astype(np.int32).tobytes(),
                "nexts": b" ".join(map(words.__getitem__, ids[at[mine] + length - 1].tolist())),
                "counts": counts[mine].astype(np.int64).tobytes(),
            }
    if lengths[0] == 1:
        # The empty phrase stands for all words of the text.
        total = np.array([np.count_nonzero(ids)], np.int64)
        yield {"slice": 0, "prefixes": b"", "widths": np.int32(1).tobytes(), "nexts": b"", "counts": total.tobytes()}


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language, put together until there are enough."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text = text.as_py().encode()
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= PORTION_BYTES or sum(sizes.values()) >= 2 * PORTION_BYTES:
                largest = max(sizes, key=sizes.get)
                yield largest, b".".join(held.pop(largest))
                del sizes[largest]
    for lang, texts in held.items():
        yield lang, b".".join(texts)


def _merged(slices: pa.Table, least: int) -> pa.Table:
    """Sum the slices of stripes element by element; phrases found fewer than ``least`` times are left out."""

    def split(column: str) -> pa.DictionaryArray:
        return pc.list_flatten(pc.split_pattern(slices[column], " ")).combine_chunks().dictionary_encode()

    def numbers(column: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(slices[column].to_pylist()), kind)

    prefixes, nexts = split("prefixes"), split("nexts")
    codes = np.repeat(prefixes.indices.to_numpy(), numbers("widths", np.int32)).astype(np.int64)
    codes = codes * len(nexts.dictionary) + nexts.indices.to_numpy()
    order = np.argsort(codes)
    codes = codes[order]
    starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    totals = np.add.reduceat(numbers("counts", np.int64)[order], starts)
    kept = totals >= least
    before, last = np.divmod(codes[starts[kept]], len(nexts.dictionary))
    before = pc.replace_substring(prefixes.dictionary.take(pa.array(before)), "\t", " ")
    last = nexts.dictionary.take(pa.array(last))
    phrases = pc.if_else(pc.equal(before, ""), last, pc.binary_join_element_wise(before, last, " "))
    lang = pa.repeat(slices["lang"][0], len(phrases))
    return pa.table({"lang": lang, "phrase": phrases, "frequency": totals[kept]})


def _count(
    docs: DataFrame, lengths: range, least: int, n_slices: int, pairs: dict[str, FrequentPairs] | None = None
) -> DataFrame:
    """Frequencies of all phrases of the given lengths that occur at least ``least`` times."""
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for lang, text in _portions(batches):
            if frequent is not None and lang not in frequent:
                continue
            rows = list(_slices(text, lengths, n_slices, frequent and frequent[lang]))
            if rows:
                columns = {name: [row[name] for row in rows] for name in rows[0]}
                columns |= {name: pa.array(columns[name], pa.binary()).cast(pa.string()) for name in ("prefixes", "nexts")}
                columns["slice"] = pa.array(columns["slice"], pa.int32())
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(rows), **columns})

    slices = docs.mapInArrow(stripes, SLICES)
    merged = slices.groupBy("lang", "slice").applyInArrow(lambda table: _merged(table, least), PHRASES)
    return written(merged, "phrases")


def _frequent_pairs(phrases: DataFrame) -> dict[str, FrequentPairs] | None:
    """The frequent pairs per language, or None if they are too many to be sent to all tasks."""
    pairs = phrases.where(F.size(F.split("phrase", " ")) == 2).select("lang", "phrase")
    if pairs.limit(MAX_PAIRS + 1).count() > MAX_PAIRS:
        return None
    by_lang: dict[str, list[str]] = {}
    for lang, phrase in pairs.toArrow().to_pandas().itertuples(index=False):
        by_lang.setdefault(lang, []).append(phrase)
    return {lang: FrequentPairs(found) for lang, found in by_lang.items()}


def phrase_frequencies(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """``lang``, ``phrase`` and ``frequency`` of all phrases of up to ``longest`` words found ``least`` times or more.

    The empty phrase holds the number of all words.  ``docs`` has ``text`` and
    ``lang``; a null text is empty, a null language is ``und``.  Letters A to Z
    are lower-cased, pieces end at ``.,;:!?`` and line ends, and words at spaces and tabs.
    """
    docs = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_slices = size // GROUP_BYTES + 1
    short = _count(docs, range(1, min(longest, 2) + 1), least, n_slices)
    if longest < 3:
        return short
    return short.unionAll(_count(docs, range(3, longest + 1), least, n_slices, _frequent_pairs(short)))


def collocations(
    docs: DataFrame, longest: int = 4, least: int = 30, per_language: int = 2000, covered_percent: int = 80
) -> DataFrame:
    """The best-scoring phrases of two to ``longest`` words of each language.

    A phrase found ``a`` times is cut in two where that scores lowest: with
    ``l`` and ``r`` the frequencies of the parts, the score is 2,000,000 a / (l + r),
    rounded down; of equal cuts the first counts.  A phrase that lies within a
    longer one with at least ``covered_percent`` percent of its frequency is
    left out.  Returns ``lang``, ``rank`` (by score, then frequency, then
    phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    Texts and languages are read as :func:`phrase_frequencies` says.  Repeated
    documents count each time; an empty table gives an empty result.
    """
    found = phrase_frequencies(docs, longest, least)
    lookup = broadcast_if_small(found)
    words = F.split("phrase", " ")
    phrases = found.where(F.size(words) > 1).select("lang", "phrase", F.col("frequency").alias("a"), words.alias("words"))

    def part(first, size, name):
        return F.array_join(F.slice("words", first, size), " ").alias(name)

    n_words = F.size("words")
    # Any longer phrase holds one that is a single word longer and at least as frequent.
    within = phrases.where(n_words > 2).select("lang", "a", F.explode(F.array(part(1, n_words - 1, "x"), part(2, n_words - 1, "x"))).alias("phrase"))
    covering = within.groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    # 100 * longer >= percent * a, without products that could pass 64 bits.
    enough = F.ceil(F.col("a").cast("decimal(19,0)") * covered_percent / 100)
    whole = phrases.join(covering, ["lang", "phrase"], "left").where(F.col("_longer").isNull() | (F.col("_longer") < enough))

    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), n_words - 1))).select(
        "lang", "phrase", "a", "k", part(1, F.col("k"), "left"), part(F.col("k") + 1, n_words, "right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(lookup.select("lang", F.col("phrase").alias(side), F.col("frequency").alias(name)), ["lang", side])
    score = F.expr("cast(a as decimal(19,0)) * 2000000 div (cast(l as decimal(19,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    totals = found.where("phrase = ''").select("lang", F.col("frequency").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= per_language)
        .join(F.broadcast(totals) if lookup is not found else totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
