"""Document fingerprints that show how much two texts share, by built-in column functions alone.

One-permutation MinHash: every shingle is hashed once, the hash space is dealt
into equal bins, and each bin keeps its smallest hash. An empty bin borrows
from a full one, chosen at random by the bin and the number of the try, so
that similar texts borrow alike. Of each bin only the lowest bits are stored, and
the similarity estimate is corrected for bits that agree by chance.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
BINS = 256
BITS = 4

# Tries by which most empty bins find a full one; what is left takes the full bin that hashes lowest with it.
TRIES = 6

_EMPTY = (1 << 55) - 1


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _numbers(values) -> Column:
    """A constant array; spelled as one string, it stays one small node of the plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _shingle_hashes(text: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` neighbouring words; a shorter text is one run."""
    split = F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")

    def rolled(h: Column) -> Column:
        runs = F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - (words - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, words)]),
        )
        short = F.when(F.size(h) > 0, F.array(F.xxhash64(F.array_join(F.transform(h, lambda x: x.cast("string")), " ")))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(h) >= words, runs).otherwise(short)

    return _let(F.transform(split, lambda w: F.xxhash64(w)), rolled)


def _fill(smallest: Column, bins: int) -> Column:
    """Lend each empty bin the value of a full one."""
    rng = random.Random(bins)
    tries = [_numbers(rng.randrange(bins) for _ in range(bins)) for _ in range(TRIES)]
    value = lambda i: F.nullif(F.get(smallest, i), F.lit(_EMPTY))
    placed = F.transform(smallest, lambda v, i: F.struct(i.alias("i"), v.alias("v")))

    def lend(full: Column) -> Column:
        # A text with few shingles leaves most bins empty; a bin then takes the full one that comes first in its own order.
        turn = lambda j: F.array_min(F.transform(full, lambda s: F.struct(F.xxhash64(j, s["i"]).alias("turn"), s["v"].alias("v"))))
        borrowed = lambda j: F.coalesce(*[value(F.get(bin_of, j).cast("int")) for bin_of in tries], turn(j)["v"])
        return F.transform(smallest, lambda own, j: F.when(own != _EMPTY, own).otherwise(borrowed(j)))

    return _let(F.filter(placed, lambda s: s["v"] != _EMPTY), lend)


def fingerprint(text: Column, words: int = SHINGLE_WORDS, bins: int = BINS) -> Column:
    """Fingerprint of a whole text: one hexadecimal digit (the lowest four bits) for each bin.

    Equal texts have equal fingerprints. Null, empty and blank texts have the
    empty fingerprint, ``-``.
    """
    bin_bits = bins.bit_length() - 1

    def bins_of(hashes: Column) -> Column:
        # Bin number in the high bits, hash below: after sorting, each bin's smallest hash comes first.
        marks = _numbers((b << 55) | _EMPTY for b in range(bins))
        placed = F.transform(hashes, lambda h: F.shiftrightunsigned(h, 64 - bin_bits - 55))
        return F.sort_array(F.concat(placed, marks))

    def first_of_bins(ordered: Column) -> Column:
        first = F.filter(ordered, lambda x, i: (i == 0) | (F.shiftright(x, 55) != F.shiftright(F.get(ordered, i - 1), 55)))
        return F.transform(first, lambda x: x.bitwiseAND(F.lit(_EMPTY)))

    names = F.array(*[F.lit(c) for c in "0123456789abcdef"])
    digits = lambda smallest: F.transform(_fill(smallest, bins), lambda v: F.get(names, v.bitwiseAND(F.lit(15)).cast("int")))
    filled = lambda hashes: F.array_join(_let(_let(bins_of(hashes), first_of_bins), digits), "")
    return _let(_shingle_hashes(text, words), lambda h: F.when(F.size(h) == 0, F.lit("-")).otherwise(filled(h)))


def likeness(one: Column, other: Column, bins: int = BINS) -> Column:
    """Estimated share of shingles that two texts have in common, 0 to 1, from their fingerprints.

    Bins that differ still agree in their low bits with probability 2^-4,
    which the estimate removes. Two empty texts are alike; an empty and a full
    one are not.
    """
    chance = 1.0 / (1 << BITS)
    digits = 15
    same = F.lit(0)
    for at in range(1, bins + 1, digits):
        n = min(digits, bins + 1 - at)
        x = [F.conv(F.substring(f, at, n), 16, 10).cast("long") for f in (one, other)]
        same = same + n - _let(x[0].bitwiseXOR(x[1]), lambda d: F.bit_count(_any_bit(d)))
    found = (same / bins - chance) / (1 - chance)
    empty = (one == "-") | (other == "-")
    return F.when(one == other, F.lit(1.0)).when(empty, F.lit(0.0)).otherwise(F.greatest(found, F.lit(0.0)))


def _any_bit(d: Column) -> Column:
    """Lowest bit of each group of four set where any of the four is."""
    folded = d.bitwiseOR(F.shiftright(d, 1))
    return folded.bitwiseOR(F.shiftright(folded, 2)).bitwiseAND(F.lit(0x111111111111111))
