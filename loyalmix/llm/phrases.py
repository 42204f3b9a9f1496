"""Phrases whose words occur together more often than apart, mined from a sample and checked in full.

Toivonen's method: after a count of all single words, a sample proposes frequent phrases of
frequent words. One pass over all texts then counts the proposed phrases and their negative
border: phrases that aren't proposed although all their parts are. If a phrase of the border turns out frequent, the sample missed it; another
pass counts it by name, with the longer phrases that it now makes possible. The passes end
when nothing was missed; the counts are then complete and exact, whatever the sample held.

The border is large and mostly rare, so the first pass counts it by hash. A sum below
the threshold proves that a phrase is rare, whatever shares its hash. Which phrases are
proposed travels to the tasks as a bitmap of fixed size. Phrases that share a bit are
counted without need; none is lost by it.

Most phrases of a block of texts occur there once, so a shuffle has nearly as many counts as
the texts have words. They travel packed, many to a row, and are unpacked where they are summed.

Defined results: a null text counts as empty; a null language is ``und``. Words are
separated by spaces and tabs; punctuation and line ends separate pieces, which no phrase
crosses. Only letters A-Z are put in lower case.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loyalmix.operators.ordering import with_position
from loyalmix.storage import checkpoint_root

LEAST_COUNT = 10
LONGEST = 3
#: A phrase gives way to a longer one that accounts for this many percent of its occurrences.
COVERED_PERCENT = 50
TOP_PHRASES = 2000
#: Share of the documents that propose phrases, and how often a phrase must occur there.
SAMPLE_SHARE = 0.1
SAMPLE_COUNT = 2
#: The bitmap has 2 ** 27 bits: 16 MB, however many phrases are proposed.
BITMAP_LOG2 = 27
#: Languages whose totals are sent to every task, some 10 MB; more are matched by a shuffle.
BROADCAST_LANGS = 100_000
#: Words that a task counts at a time.
BLOCK_WORDS = 1 << 20
#: Counts are packed by the first bits of their hash, and the next 32 bits are kept for each. Phrases
#: with a name are fewer and have fewer different ones, so they need fewer slices than the border.
BORDER_BITS = 12
NAMED_BITS = 8
#: Packed rows that a task hands to Spark at a time.
SENT_ROWS = 1_000

#: A byte that UTF-8 never uses stands for the end of a piece.
PIECE_END = b"\xff"
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\v\f\r", PIECE_END * 10)
MIX = np.uint64(0x9E3779B97F4A7C15)

#: Counts of a phrase by name, or, where ``phrase`` is null, of a phrase known by hash only.
COUNTS = pa.schema({"hash": pa.int64(), "proposed": pa.bool_(), "lang": pa.string(), "phrase": pa.string(), "n": pa.int64()})
#: Counts of one slice of the hashes; ``phrases`` has one a line, or is null where they are known by hash only.
PACKED = "slice int, proposed boolean, lang string, slots array<int>, counts array<int>, phrases string"


def rows_of(*columns) -> pa.RecordBatch:
    """Counts as a batch of rows; the columns are those of ``COUNTS``, or None for nulls."""
    n = len(columns[-1])
    arrays = [pa.nulls(n, kind) if values is None else pa.array(values, kind) for values, kind in zip(columns, COUNTS.types)]
    return pa.RecordBatch.from_arrays(arrays, schema=COUNTS)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, with ``PIECE_END`` between and after pieces."""
    spaced = (text or "").encode().lower().translate(PIECE_ENDS).replace(PIECE_END, b" \xff ")
    return [*spaced.split(), PIECE_END]


def slots_of(hashes: np.ndarray) -> np.ndarray:
    """The place of each phrase in a bitmap."""
    return hashes >> np.uint64(64 - BITMAP_LOG2)


class Bitmap:
    """A set of phrases, known by one bit each."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(1 << (BITMAP_LOG2 - 6), np.uint64) if bits is None else bits

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        slots = slots_of(hashes)
        return (self.bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)

    def __or__(self, other: Bitmap) -> Bitmap:
        return Bitmap(self.bits | other.bits)


def bitmap(phrases: DataFrame) -> Bitmap:
    """The bitmap of a column ``hash``. The driver gets the bitmap's words, not the phrases."""
    slot = F.shiftrightunsigned("hash", 64 - BITMAP_LOG2)
    packed = phrases.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("word")
    ).toArrow()
    found = Bitmap()
    found.bits[packed["at"].to_numpy()] = packed["word"].to_numpy().view(np.uint64)
    return found


def count_block(
    ids: np.ndarray, names: list[tuple[str, bytes]], known: Bitmap | None, fresh: Bitmap | None, longest: int, sampling: bool = False
) -> Iterator[pa.RecordBatch]:
    """Count the phrases of a block of words whose parts are all in ``known``.

    ``ids`` numbers the words in ``names``; 0 ends a piece. Phrases in ``known`` are counted
    by name, the border by hash. With ``fresh``, only phrases that are in it or have a part
    in it are counted, all by name. When ``sampling``, all phrases of known words are counted,
    by hash. Single words are only counted if ``longest`` is 1.
    """
    hashes = np.array([xxh64_intdigest(word, hash_of_lang(lang)) for lang, word in names], np.uint64)
    total = len(names)
    keys, bound, chain = ids.astype(np.int64), total, hashes[ids]
    # Of the phrase at each position: whether all its parts are known, and whether any is fresh.
    part_known, part_fresh = ids > 0, np.zeros(len(ids), bool)
    for size in range(1, longest + 1):
        if size > 1:
            if bound * total >= 1 << 63:
                found, keys = np.unique(keys, return_inverse=True)
                bound = len(found)
            keys = keys[:-1] * total + ids[size - 1 :]
            bound *= total
            chain = (chain[:-1] ^ chain[:-1] >> np.uint64(32)) * MIX ^ hashes[ids[size - 1 :]]
            part_known = part_known[:-1] & part_known[1:]
            part_fresh = part_fresh[:-1] | part_fresh[1:]
        at = np.flatnonzero(part_known)
        mixed = (chain[at] ^ chain[at] >> np.uint64(32)) * MIX
        proposed = np.ones(len(at), bool) if known is None or sampling and size > 1 else known(mixed)
        if fresh is not None and size > 1:
            part_fresh[at] |= fresh(mixed)
        part_known[at] = proposed
        if size == 1 < longest:
            continue
        wanted = np.ones(len(at), bool) if fresh is None else part_fresh[at]
        named = np.zeros(len(at), bool) if sampling else proposed if fresh is None else wanted
        border, n = np.unique(mixed[wanted & ~named], return_counts=True)
        yield rows_of(border.view(np.int64), np.zeros(len(n), bool), None, None, n)
        by_name = np.flatnonzero(wanted & named)
        _, first, n = np.unique(keys[at[by_name]], return_index=True, return_counts=True)
        first = by_name[first]
        phrases = [b" ".join([names[i][1] for i in ids[p : p + size].tolist()]).decode() for p in at[first].tolist()]
        langs = [names[i][0] for i in ids[at[first]].tolist()]
        yield rows_of(mixed[first].view(np.int64), proposed[first], langs, phrases, n)


def packed(counts: pa.Table) -> pa.Table:
    """The counts of a block as rows of ``PACKED``. No phrase has a line end, so one can stand between two."""
    hashes = counts["hash"].to_numpy().view(np.uint64)
    bits = np.where(counts["phrase"].is_null().to_numpy(), BORDER_BITS, NAMED_BITS).astype(np.uint64)
    sliced = pa.table({
        "slice": (hashes >> np.uint64(64) - bits).astype(np.int32), "proposed": counts["proposed"], "lang": counts["lang"],
        "slot": (hashes >> np.uint64(32) - bits).astype(np.uint32).view(np.int32), "n": counts["n"].cast(pa.int32()),
        "phrase": counts["phrase"],
    })
    rows = sliced.group_by(["slice", "proposed", "lang"], use_threads=False).aggregate([(c, "list") for c in ("slot", "n", "phrase")])
    return pa.table({
        "slice": rows["slice"], "proposed": rows["proposed"], "lang": rows["lang"], "slots": rows["slot_list"],
        "counts": rows["n_list"], "phrases": pc.binary_join(rows["phrase_list"], "\n"),
    })


def summed(counts: DataFrame) -> DataFrame:
    """Sums of the counts in rows of ``PACKED``, as rows of ``COUNTS``.

    The number of partitions is given, since Spark would merge them by their packed size.
    """
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    phrases = F.coalesce(F.split("phrases", "\n"), F.array().cast("array<string>"))
    unpacked = counts.repartition(partitions, "slice").select(
        "slice", "proposed", "lang", F.inline(F.arrays_zip("slots", "counts", phrases)).alias("slot", "n", "phrase")
    )
    hashed = lambda bits: F.shiftleft(F.col("slice").cast("long"), 64 - bits).bitwiseOR(
        F.shiftleft(F.col("slot").cast("long").bitwiseAND((1 << 32) - 1), 32 - bits)
    )
    key = F.when(F.col("phrase").isNull(), hashed(BORDER_BITS)).otherwise(hashed(NAMED_BITS))
    sums = unpacked.groupBy("slice", "slot", "proposed", "lang", "phrase").agg(F.sum("n").alias("n"))
    return sums.select(key.alias("hash"), "proposed", "lang", "phrase", "n")


def hash_of_lang(lang: str) -> int:
    return xxh64_intdigest(lang.encode())


def count_phrases(
    documents: DataFrame, known: Bitmap | None, fresh: Bitmap | None = None, longest: int = LONGEST, sampling: bool = False
) -> DataFrame:
    """Counts over all texts, as ``count_block`` makes them for a block of words.

    ``documents`` has ``lang`` and ``text``. The row with an empty phrase has a language's
    number of words. Every block is counted before its phrases are shuffled.
    """

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            names = [("", b"")] * next(numbers)
            for lang, words in vocabulary.items():
                for word, number in words.items():
                    names[number] = (lang, word)
            ids = np.concatenate(pieces)
            pieces.clear()
            sizes = rows_of([0] * len(totals), [True] * len(totals), list(totals), [""] * len(totals), list(totals.values()))
            counts = pa.Table.from_batches([*count_block(ids, names, known, fresh, longest, sampling), sizes])
            # Spark holds a whole batch outside its heap, so batches are small.
            yield from packed(counts).to_batches(SENT_ROWS)

        def new() -> tuple:
            numbers = count(1)
            return numbers, defaultdict(lambda: defaultdict(numbers.__next__, {PIECE_END: 0})), [], defaultdict(int)

        numbers, vocabulary, pieces, totals = new()
        held = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), (value.as_py() for value in batch["text"])):
                words = words_of(text)
                ids = np.fromiter(map(vocabulary[lang].__getitem__, words), np.int32, len(words))
                pieces.append(ids)
                totals[lang] += int(np.count_nonzero(ids))
                held += len(ids)
                if held >= BLOCK_WORDS:
                    yield from flush()
                    numbers, vocabulary, pieces, totals = new()
                    held = 0
        if pieces:
            yield from flush()

    # The blocks are counted already; summing them again before the shuffle would gain little.
    return summed(documents.select("lang", "text").mapInArrow(blocks, PACKED))


def frequent_phrases(
    documents: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, longest: int = LONGEST,
    sample: float = SAMPLE_SHARE,
) -> DataFrame:
    """All phrases of up to ``longest`` words with at least ``least`` occurrences in a language:
    ``lang``, ``phrase``, ``size``, ``n``. Rows of size 0 have the languages' numbers of words."""
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    named = F.col("phrase").isNotNull() & (F.col("phrase") != "")
    words = count_phrases(rows, None, longest=1).where((F.col("n") >= least) | (F.col("phrase") == "")).checkpoint()
    known = bitmap(words.where(named))
    seen = count_phrases(rows.sample(sample, seed=1), known, longest=longest, sampling=True)
    known = known | bitmap(seen.where(F.col("phrase").isNull() & (F.col("n") >= SAMPLE_COUNT)))
    fresh, passes = None, [words]
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    while longest > 1:
        found = count_phrases(rows, known, fresh, longest).where((F.col("n") >= least) & (F.col("phrase").isNull() | named)).checkpoint()
        passes.append(found.where(named))
        # Of phrases with a name, only those that could be part of a longer one matter here.
        missed = found.where(~F.col("proposed") & (F.col("phrase").isNull() | (size < longest)))
        if missed.isEmpty():
            break
        fresh = bitmap(missed)
        known = known | fresh
    # Phrases that share a bit with a missed one are counted again, with the same count.
    counts = reduce(DataFrame.unionByName, passes).groupBy("lang", "phrase").agg(F.max("n").alias("n"))
    return counts.select("lang", "phrase", size.alias("size"), "n")


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def phrase_scores(frequent: DataFrame) -> DataFrame:
    """Each phrase of two words or more at its weakest cut: ``lang``, ``phrase``, ``size``, ``a``, ``l``, ``r``, ``score``.

    The score is the whole number of millionths in a * a / (l * r), where a phrase occurs a
    times and its two parts l and r times; of equal cuts the first counts.
    """
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    counts = frequent.where("size > 0").select("lang", "phrase", "n")
    cuts = (
        frequent.where("size > 1").withColumn("words", F.split("phrase", " "))
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .select("lang", "phrase", "size", F.col("n").alias("a"), "cut", _part(1, F.col("cut")).alias("left"),
                _part(F.col("cut") + 1, F.col("size")).alias("right"))
    )
    both = (
        cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("over", exact("a") * exact("a") * F.lit(1000000).cast("decimal(7,0)"))
        .withColumn("under", exact("l") * exact("r"))
        .withColumn("score", F.expr("over div under"))
    )
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("w")
    return both.groupBy("lang", "phrase", "size", "a").agg(weakest).select("lang", "phrase", "size", "a", "w.l", "w.r", "w.score")


def without_covered(phrases: DataFrame, percent: int = COVERED_PERCENT) -> DataFrame:
    """Leave out phrases that mostly occur inside a longer one of ``phrases``."""
    inner = (
        phrases.where("size > 2").withColumn("words", F.split("phrase", " "))
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
        .groupBy("lang", _part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    )
    covered = inner.withColumn("longer", F.col("longer") * 100)
    return phrases.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") < percent * F.col("a"))
    ).drop("longer")


def collocations(
    documents: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, longest: int = LONGEST,
    top: int = TOP_PHRASES, sample: float = SAMPLE_SHARE,
) -> DataFrame:
    """Each language's ``top`` phrases by score: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``n`` is the language's number of words. Ranks come from one range-partitioned sort, so
    a language with most of the phrases isn't sorted in one task.
    """
    frequent = frequent_phrases(documents, text, lang, least, longest, sample).checkpoint()
    kept = without_covered(phrase_scores(frequent))
    placed = with_position(kept, "lang", F.desc("score"), F.desc("a"), "phrase", name="place")
    starts = placed.groupBy("lang").agg(F.min("place").alias("start"))
    langs = starts.join(frequent.where("size = 0").select("lang", "n"), "lang").checkpoint()
    if langs.count() <= BROADCAST_LANGS:
        langs = F.broadcast(langs)
    rank = (F.col("place") - F.col("start") + 1).alias("rank")
    return placed.join(langs, "lang").where(rank <= top).select("lang", rank, "phrase", "a", "l", "r", "n", "score")
