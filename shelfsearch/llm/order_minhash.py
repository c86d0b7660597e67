"""Order MinHash: text fingerprints whose likeness follows the edit distance.

Marçais et al. (2019) draw, for each entry of a sketch, the l numbered k-mers
with the smallest hashes and keep them in text order, so an entry survives only
if the same pieces of text stand in the same order. Here k-mers are word pairs,
l is 2, and one hash serves all entries: its first bits deal the k-mers out to
the entries' places (one-permutation hashing, Li et al. 2012).

All of it is one column expression on the row's own text: no shuffle, and a
group of copies costs no more than other rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Entries of a sketch; each has two places, of which each holds the k-mer with the least hash.
ENTRIES = 64
#: Longest word that is a piece of its own.
LONG_WORD = 24
_PLACE_BITS = 7
_HASH_BITS = 28
_POSITION_BITS = 28
_POSITIONS = (1 << _POSITION_BITS) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _numbered(pairs: Column) -> Column:
    """Hashes with positions, the same pair's second, third ... occurrence hashed with its number.

    ``pairs`` is sorted by hash, so occurrences are runs.
    """
    def changed(i: Column) -> Column:
        return (i == 0) | (F.shiftright(F.get(pairs, i), _POSITION_BITS) != F.shiftright(F.get(pairs, i - 1), _POSITION_BITS))

    def numbers(starts: Column) -> Column:
        def run(start: Column, j: Column) -> Column:
            end = F.coalesce(F.get(starts, j + 1), F.size(pairs))
            return F.transform(F.slice(pairs, start + 1, end - start), lambda pair, n: F.when(n == 0, pair).otherwise(
                F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.shiftright(pair, _POSITION_BITS), n), 64 - _PLACE_BITS - _HASH_BITS),
                            _POSITION_BITS).bitwiseOR(pair.bitwiseAND(F.lit(_POSITIONS)))))
        return F.when(F.size(starts) == F.size(pairs), pairs).otherwise(F.sort_array(F.flatten(F.transform(starts, run))))

    return _let(F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), changed), numbers)


def _entries(pairs: Column) -> Column:
    """The sketch's entries: entry number and 32-bit hash of its two k-mers in text order, in one long."""
    place_at = _HASH_BITS + _POSITION_BITS

    def place(pair: Column) -> Column:
        return F.shiftright(pair, place_at)

    def entry(least: Column) -> Column:
        def of(pair: Column, i: Column) -> Column:
            other = F.get(least, i + 1)
            mine = F.shiftright(pair, _POSITION_BITS)
            theirs = F.shiftright(other, _POSITION_BITS)
            paired = (place(pair) % 2 == 0) & F.coalesce(place(other) == place(pair) + 1, F.lit(False))
            in_order = pair.bitwiseAND(F.lit(_POSITIONS)) < other.bitwiseAND(F.lit(_POSITIONS))
            value = F.when(~paired, F.xxhash64(mine)).when(in_order, F.xxhash64(mine, theirs)).otherwise(F.xxhash64(theirs, mine))
            follows = (place(pair) % 2 == 1) & (i > 0) & F.coalesce(place(F.get(least, i - 1)) == place(pair) - 1, F.lit(False))
            return F.when(~follows, F.shiftleft(F.shiftright(place(pair), 1), 32).bitwiseOR(F.shiftrightunsigned(value, 32)))
        return F.array_compact(F.transform(least, of))

    first = F.filter(pairs, lambda pair, i: (i == 0) | (place(pair) != place(F.get(pairs, i - 1))))
    return _let(first, entry)


def _pieces(words: Column) -> Column:
    """The words, with those of more than ``LONG_WORD`` characters as overlapping runs of four, so that texts without spaces have pieces too."""
    def runs(word: Column) -> Column:
        return _let(F.split(word, ""), lambda chars: F.transform(chars, lambda c, i: F.concat(
            c, *[F.coalesce(F.get(chars, i + n), F.lit("")) for n in (1, 2, 3)])))
    is_long = lambda w: F.char_length(w) > LONG_WORD
    return F.when(F.exists(words, is_long), F.flatten(F.transform(words, lambda w: F.when(is_long(w), runs(w)).otherwise(F.array(w))))).otherwise(words)


def sketch(text: Column) -> Column:
    """The text's sketch, up to 64 longs; null and texts without words have an empty one.

    Words are split at ASCII white space, and long ones into runs of characters. The last piece also counts alone, so a
    text of one word has a sketch. Of texts over 268 million words, positions repeat.
    """
    def pairs(words: Column) -> Column:
        def hashed(word: Column, i: Column) -> Column:
            h = F.shiftrightunsigned(F.xxhash64(word, F.get(words, i + 1)), 64 - _PLACE_BITS - _HASH_BITS)
            return F.shiftleft(h, _POSITION_BITS).bitwiseOR(i.cast("long").bitwiseAND(F.lit(_POSITIONS)))
        return F.sort_array(F.transform(words, hashed))

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return _let(_let(words, _pieces), lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        _let(pairs(w), lambda p: _let(_numbered(p), _entries))))


def to_text(sketched: Column) -> Column:
    """A sketch as text: ten hexadecimal digits for each entry."""
    return F.array_join(F.transform(sketched, lambda e: F.lpad(F.lower(F.hex(e)), 10, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Equal entries of two sketches as a share of the entries that either has, 0 to 1; two empty ones are alike."""
    number = lambda e: F.shiftright(e, 32)
    either = F.size(F.array_union(F.transform(a, number), F.transform(b, number)))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / either)
