"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint takes, for each of 64 bits, the majority over the hashes of all word shingles, so
similar texts get fingerprints that differ in few bits. Fingerprints are cut into segments. If two
differ in at most r bits, at least one segment differs in few enough bits to be found by looking up
every value of a small Hamming ball around it; each match is then verified on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.components import components
from tripwright.llm.frames import frozen, packed, values_of

SEED = 42
BITS = 64
#: Shingles whose bits are counted at a time, which bounds the memory for a very long text.
CHUNK = 16_384


def simhash(text: str | None, width: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    windows = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, windows), repeat(SEED)), dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """SimHash of a text column (a long)."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t, width) for t in values_of(texts)), pa.int64())

    return of(text)


def ball(start: int, width: int, radius: int) -> list[int]:
    """Bit masks of up to ``radius`` set bits within one segment, as signed 64-bit integers."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(start, start + width), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int, segments: int = 2) -> DataFrame:
    """Pairs (x, y) of fingerprints that differ in 1 to ``max_bits`` bits.

    ``prints`` has one row for each distinct ``fingerprint``. With r bits over m
    segments, the first r mod m + 1 segments are searched within r // m bits and the others within one
    bit less: if all of them differed by more, the total would exceed r.
    """
    radius, rest = divmod(max_bits, segments)
    size = BITS // segments
    probes, table = [], []
    for s in range(segments):
        near = radius if s <= rest else radius - 1
        if near < 0:
            continue
        start, width = s * size, size if s < segments - 1 else BITS - s * size
        whole = ((1 << width) - 1) << start
        mask = F.lit(whole - (1 << BITS) if whole >> (BITS - 1) else whole)
        key = F.col("fingerprint").bitwiseAND(mask)
        flips = F.explode(F.array(*[F.lit(m) for m in ball(start, width, near)]))
        table.append(prints.select(F.lit(s).alias("segment"), key.alias("key"), F.col("fingerprint").alias("y")))
        flipped = prints.select(F.col("fingerprint").alias("x"), key.alias("own"), flips.alias("flip"))
        probes.append(flipped.select(F.lit(s).alias("segment"), F.col("own").bitwiseXOR(F.col("flip")).alias("key"), "x"))
    left, right = probes[0], table[0]
    for p, t in zip(probes[1:], table[1:]):
        left, right = left.union(p), right.union(t)
    close = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits
    return left.join(right, ["segment", "key"]).where(close & (F.col("x") < F.col("y"))).select("x", "y")


def fingerprint_groups(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """(fingerprint, id, group) for each distinct fingerprint of ``prints`` (id, fingerprint) that has an id.

    ``id`` is the smallest with that fingerprint. ``group`` is the smallest fingerprint that links reach;
    ids do not link, so different texts may share one.
    """
    distinct = frozen(prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")))
    joined = components(close_pairs(distinct, max_bits, segments))
    return distinct.join(joined, distinct["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("group")
    )


def near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", width: int = 3, max_bits: int = 2, segments: int = 2
) -> DataFrame:
    """(id, fingerprint, component) of every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; a component is named by
    the smallest id that links reach. Equal fingerprints are settled first by one grouped minimum, so a
    large group of copies counts as one row in the search.

    Null, empty and blank texts have fingerprint 0 and link like any other. Rows with a null id get a
    fingerprint but no component. Rows that share an id are linked only if their texts are alike; if not,
    two components can bear the same name.
    """
    prints = frozen(docs.select(docs[f"`{key}`"].alias("id"), fingerprint(docs[f"`{text}`"], width).alias("fingerprint")))
    groups = frozen(fingerprint_groups(prints, max_bits, segments))
    names = groups.groupBy("group").agg(F.min("id").alias("component"))
    named = groups.join(names, "group").select("fingerprint", "component")
    return prints.join(named, "fingerprint", "left").select(
        "id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component")).alias("component")
    )


def one_per_group(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", width: int = 3, max_bits: int = 2, segments: int = 2
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Of rows that repeat that id within the group, one stays; different texts under one id are in groups
    of their own and all stay. Rows with a null id cannot be compared by name and stay.
    """
    rows = docs.select(
        packed(docs).alias("document"), docs[f"`{key}`"].alias("id"), fingerprint(docs[f"`{text}`"], width).alias("fingerprint")
    )
    groups = fingerprint_groups(frozen(rows.select("id", "fingerprint")), max_bits, segments)
    keep = frozen(groups.groupBy("group").agg(F.min(F.struct("id", "fingerprint")).alias("first")).select("first.*"))
    named = rows.where("id is not null").join(keep, ["id", "fingerprint"], "left_semi").dropDuplicates(["id", "fingerprint"])
    return named.select("document.*").unionByName(docs.where(docs[f"`{key}`"].isNull()))
