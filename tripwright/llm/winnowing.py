"""Document fingerprints by winnowing: a few hashes per text that survive edits elsewhere in it.

Every run of ``gram`` words is hashed. Of each ``window`` successive hashes the least is kept, the
rightmost among equal ones, together with its place. Successive windows mostly agree on their choice, so
about 2 of ``window + 1`` hashes remain. Two texts that share ``gram + window - 1`` successive words have a
whole window in common and so are sure to share a kept hash; shared runs shorter than ``gram`` never do.

All of it is computed within the row that holds the text, in time linear in its length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwright.llm.frames import let, words_of

GRAM = 5
WINDOW = 8


#: A hash gives way to the place of its run in its lowest bits while windows choose; no text has more words.
PLACES = (1 << 30) - 1


def run_hash(words: Column, at: Column, gram: int) -> Column:
    """Hash of the ``gram`` words from ``at`` on, or of those that are left."""
    return F.xxhash64(*[F.get(words, at + k) for k in range(gram)])


def least_in_windows(values: Column, window: int) -> Column:
    """The least of every ``window`` successive values; of all of them if they are fewer.

    Minima over 2, 4, 8 values come from two neighbours of the step before, so wide windows cost few passes.
    """

    def least_of_two(of: Column, apart: int) -> Column:
        return let(of, lambda v: F.transform(v, lambda x, i: F.least(x, F.get(v, i + apart))))

    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        values = least_of_two(values, step)
        covered += step
    return let(values, lambda v: F.slice(v, 1, F.greatest(F.size(v) - (window - 1), F.lit(1))))


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept hashes of a text and their places, as a struct of two arrays of equal length.

    ``hashes`` are longs, and ``places`` count the words before each run, in ascending order. Null, empty and
    blank texts keep nothing. A text of fewer than ``gram`` words is one run, and one with fewer than
    ``window`` runs is one window.
    """

    def places(words: Column) -> Column:
        # The higher bits decide, and of equal ones the rightmost, whose negated place is the least.
        ranked = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - gram, F.lit(0))),
            lambda i: run_hash(words, i, gram).bitwiseAND(F.lit(~PLACES)).bitwiseOR(F.lit(PLACES).cast("long") - i),
        )
        chosen = F.array_distinct(least_in_windows(ranked, window))
        kept = F.transform(chosen, lambda v: (F.lit(PLACES).cast("long") - v.bitwiseAND(F.lit(PLACES))).cast("int"))
        return F.when(F.size(words) == 0, F.array().cast("array<int>")).otherwise(kept)

    def hashed(words: Column, kept: Column) -> Column:
        return F.struct(F.transform(kept, lambda i: run_hash(words, i, gram)).alias("hashes"), kept.alias("places"))

    return let(words_of(text), lambda words: let(places(words), lambda kept: hashed(words, kept)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the different hashes of two fingerprints that both have, from 0 to 1; two empty ones are alike."""

    def share(both: Column) -> Column:
        shared, either = F.array_intersect(both["a"], both["b"]), F.array_union(both["a"], both["b"])
        return F.when(F.size(either) == 0, F.lit(1.0)).otherwise(F.size(shared) / F.size(either))

    return let(F.struct(a["hashes"].alias("a"), b["hashes"].alias("b")), share)


def fingerprint_text(found: Column) -> Column:
    """A fingerprint as text: ``hash@place`` in order, the hash in hexadecimal, joined by spaces."""

    def written(f: Column) -> Column:
        return F.transform(F.arrays_zip(f["hashes"], f["places"]), lambda x: F.concat_ws("@", F.lower(F.hex(x["hashes"])), x["places"]))

    return F.array_join(let(found, written), " ")
