"""Group spelling variants: words that are one inserted, deleted or replaced character apart.

Words are matched by grams of variable length. A gram is as short as it can be
while at most a fixed number of words hold it, so common letter sequences are
indexed by longer grams than rare ones, and no list of the index is long. One
edit touches only some of a word's grams. The rest must appear in its variant
too, and their number is the overlap that a pair of words has to reach before it
is compared letter by letter.

Where one edit could touch all grams of a word, that word is matched with the
other words of this kind in a further turn, with longer lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nxguard.llm.lines import COUPLES_OF_EDIT, odd_couples
from nxguard.llm.words import LETTER, LOWER, Words, lean, split_ranges, text_chunks
from nxguard.sources.store import shared_dir

# First byte of the letters from U+00C0 to U+00FF in UTF-8. Each has two bytes.
WIDE = 0xC3

# Marks put before and behind a word, so that grams tell its ends apart. No word holds them.
FIRST, LAST = "^", "$"

# Lengths of grams. At most seven letters of one byte fit a 64-bit number.
SHORTEST, LONGEST = 2, 7
# The most places in all words at which a gram of the first turn occurs, at least.
LIST_PLACES = 128
# Each further turn has fewer words and allows lists this many times as long.
LIST_GROWTH = 8
# Bound of the frequent grams sent to every task (8 bytes each). Lists grow where it would be exceeded.
MOST_FREQUENT = 1 << 20

WORDS_PER_TASK = 20_000


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """Runs of the letters A to Z, a to z and U+00C0 to U+00FF in UTF-8 texts, and the number of letters of each."""
    wide = data == WIDE
    inside = LETTER[data] | wide
    inside[1:] |= wide[:-1]
    words = split_ranges(data, offsets, inside)
    before = np.concatenate([[0], np.cumsum(wide)])
    return words, words.end - words.start - (before[words.end] - before[words.start])


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its number ``n`` over all texts: runs of letters, with A to Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                words, letters = letter_runs(data, offsets)
                long = letters >= min_length
                words = Words(data, words.start[long], words.end[long], words.first)
                _, first, n = np.unique(words.hashes(LOWER), return_index=True, return_counts=True)
                raw = LOWER[data].tobytes()
                spelled = [raw[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())], names=["word", "n"])

    counted = docs.select("text").mapInArrow(lean(count), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _marked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words between their marks as one array of letters, and where each begins; its last entry is the end."""
    words = column.to_pylist()
    starts = np.concatenate([[0], np.cumsum([len(w) + 2 for w in words])])
    return np.frombuffer("".join(f"{FIRST}{w}{LAST}" for w in words).encode("latin-1"), np.uint8), starts


def _grams(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length of gram, the gram at every place as a number, and whether it ends inside its word."""
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(data))
    gram = np.zeros(len(data), np.int64)
    for length in range(1, LONGEST + 1):
        gram[: len(data) - length + 1] |= data[length - 1 :].astype(np.int64) << 8 * (length - 1)
        if length >= SHORTEST:
            yield length, gram, left >= length


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, gram, whole in _grams(*_marked(batch.column("word"))):
            found, n = np.unique(gram[whole], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["gram", "places"])


def variable_grams(data: np.ndarray, starts: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decompose marked words: places of their grams, the gram at each, and for every word how many a variant must share.

    Kept are the rare grams that hold no shorter rare one. Whether a gram is
    kept follows from its own letters alone, so a variant that holds it keeps it
    too. A variant lacks at most the grams that lie over one edited letter.
    """
    size, kept = np.zeros(len(data) + 1, np.int64), np.zeros(len(data), np.int64)
    for length, gram, whole in _grams(data, starts):
        at = np.minimum(np.searchsorted(frequent, gram), max(len(frequent) - 1, 0))
        rare = whole & (frequent[at] != gram if len(frequent) else True) & (size[:-1] == 0)
        size[:-1][rare], kept[rare] = length, gram[rare]
    place = np.arange(len(data))
    inner = (size[1:] > 0) & (place + 1 + size[1:] <= place + size[:-1])
    place = np.flatnonzero((size[:-1] > 0) & ~inner)
    over = np.cumsum(np.bincount(place, minlength=len(data) + 1) - np.bincount(place + size[place], minlength=len(data) + 1))[:-1]
    # The marks are never edited.
    over[starts[:-1]] = over[starts[1:] - 1] = 0
    per_word = np.diff(np.searchsorted(place, starts))
    return place, kept[place], per_word - np.maximum.reduceat(over, starts[:-1])


def couple_bits(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64 bits for each marked word, of which one edit changes at most ``COUPLES_OF_EDIT``: the parity of its couples of neighbouring letters."""
    one, other = odd_couples(data, Words(data, starts[:-1], starts[1:], starts[:0]))
    return (one ^ other).view(np.int64)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of rows of ``words`` (``id``, ``word``, both distinct) that are one edit apart, each pair once as ``a`` and ``b``.

    Words have at least two letters, up to U+00FF. Every turn finds the pairs
    of which one word must share a gram. The last turn has lists for all
    two-letter grams, which leaves no word over.
    """
    spark, found, list_places = words.sparkSession, [], LIST_PLACES
    shared_dir(spark)
    left = words.select("id", "word").checkpoint()
    n_left = left.count()
    while n_left:
        dealt = left.repartition(-(-n_left // WORDS_PER_TASK), "id")
        counts = dealt.select("word").mapInArrow(lean(_count_grams), "gram long, places long").groupBy("gram").agg(F.sum("places").alias("places")).checkpoint()
        # So many grams at most can have more places than the limit.
        list_places = max(list_places, (counts.agg(F.sum("places")).first()[0] or 0) // MOST_FREQUENT)
        frequent = spark.sparkContext.broadcast(np.sort(counts.where(F.col("places") > list_places).select("gram").toArrow()["gram"].to_numpy()))

        def index(batches: Iterator[pa.RecordBatch], frequent=frequent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    data, starts = _marked(batch.column("word"))
                    place, gram, needed = variable_grams(data, starts, frequent.value)
                    couples = couple_bits(data, starts)
                    word = np.searchsorted(starts, place, "right") - 1
                    columns = [pa.array(gram), pa.array(place - starts[word]), batch.column("id").take(pa.array(word)), *[pa.array(x[word]) for x in (np.diff(starts), needed, couples)]]
                    yield pa.RecordBatch.from_arrays(columns, names=["gram", "start", "id", "size", "needed", "couples"])

        lists = dealt.mapInArrow(lean(index), "gram long, start long, id long, size long, needed long, couples long").checkpoint()
        # A gram that one edit leaves alone keeps its place, or moves by one if the edit before it adds a letter.
        shifts = F.explode(F.array(*[F.struct((F.col("size") + more).alias("size"), (F.col("start") + on).alias("start")) for more, on in ((0, 0), (1, 0), (1, 1))]))
        one = lists.select("gram", shifts.alias("_at"), F.col("size").alias("size_a"), *[F.col(c).alias(f"{c}_a") for c in ("id", "needed", "couples")])
        one = one.select("gram", "_at.size", "_at.start", "size_a", "id_a", "needed_a", "couples_a")
        two = lists.select("gram", "size", "start", *[F.col(c).alias(f"{c}_b") for c in ("id", "needed", "couples")])
        # Most words that share a gram differ in more couples of letters than one edit can change, and go no further.
        alike = f"(id_a < id_b or size_a < size) and greatest(needed_a, needed_b) > 0 and bit_count(couples_a ^ couples_b) <= {COUPLES_OF_EDIT}"
        met = one.join(two, ["gram", "size", "start"]).where(alike)
        shared = met.groupBy("id_a", "id_b").agg(F.count(F.lit(1)).alias("shared"), F.max(F.greatest("needed_a", "needed_b")).alias("needed"))
        likely = shared.where("shared >= needed").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        texts = [left.select(F.col("id").alias(x), F.col("word").alias(f"word_{x}")) for x in "ab"]
        pairs = likely.join(texts[0], "a").join(texts[1], "b")
        found.append(pairs.where(F.levenshtein("word_a", "word_b", 1) == 1).select("a", "b").checkpoint())
        left = left.join(lists.where("needed > 0").select("id").distinct(), "id", "left_anti").checkpoint()
        n_left, list_places = left.count(), list_places * LIST_GROWTH
    return reduce(DataFrame.unionByName, found) if found else words.select(F.col("id").alias("a"), F.col("id").alias("b"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of its forms, for every ``word`` with a ``form``.

    Each turn doubles how far a word has got. Forms grow at least twofold in
    number, so a chain is short.
    """
    shared_dir(forms.sparkSession)
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = reached.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        reached = moved.drop("_moved")
        if not moved.where("_moved").take(1):
            return reached


def group_spellings(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Spelling variants among the words of all texts, one row for each word.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. The
    form is the most frequent word one edit away, the first in code point
    order on a tie, if it occurs at least ``ratio`` times as often; else null.
    ``root`` is the last form that follows, or the word itself. Texts may be
    null, empty or long; repeated rows count again, and other columns are
    ignored. An empty table gives an empty result.
    """
    if min_length < 2:
        raise ValueError("words need at least two letters")
    shared_dir(docs.sparkSession)
    words = count_words(docs, min_length, min_count).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = words.select(F.col("id").alias("b"), F.struct((-F.col("n")).alias("less"), F.col("word").alias("form")).alias("_near"))
    best = both.join(others, "b").groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("n_near"), F.min("_near").alias("_near"))
    rated = words.join(best, "id", "left")
    often = -F.col("_near.less") >= ratio * F.col("n")
    formed = rated.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("_near.form")).alias("form"), F.when(often, -F.col("_near.less")).alias("form_n"),
    ).checkpoint()
    roots = follow_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
