"""Winnowing, conversation repair and centroid clustering, compared with plain Python versions of their rules."""

import hashlib
import heapq
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwright.llm.conversations import repair_reports, repaired_turns
from tripwright.llm.orchard import clustered, nearest_centroids, neighbour_lists
from tripwright.llm.winnowing import GRAM, WINDOW, fingerprint, fingerprint_text, likeness

WORDS = "a quiet harbour and small boats come in with fish bread wool salt from far islands before noon".split()


def fingerprints(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows = docs.select("id", fingerprint(F.col("text"), **options).alias("f")).collect()
    return {r.id: dict(zip(r.f.places, r.f.hashes)) for r in rows}


def test_each_window_keeps_a_hash_and_few_are_kept(spark):
    rng = random.Random(2)
    text = rng.choices(WORDS, k=2000)
    kept = sorted(fingerprints(spark, [" ".join(text)])[0])
    assert kept[0] < WINDOW and kept[-1] >= len(text) - GRAM + 1 - WINDOW
    assert max(b - a for a, b in zip(kept, kept[1:])) <= WINDOW
    assert len(kept) < 2.4 * len(text) / (WINDOW + 1)


def test_texts_that_share_a_long_enough_run_share_a_hash_at_it(spark):
    rng = random.Random(3)
    pairs = []
    for i in range(40):
        run = [f"shared{i}x{j}" for j in range(GRAM + WINDOW - 1)]
        a, b = ([f"{side}{j}" for j in range(rng.randint(0, 50))] for side in "ab")
        pairs.append((a + run + a[::-1], b + run, len(a), len(b)))
    found = fingerprints(spark, [" ".join(p[side]) for p in pairs for side in (0, 1)])
    for i, (_, _, at, bt) in enumerate(pairs):
        one, other = found[2 * i], found[2 * i + 1]
        places = {(p - at, q - bt) for p, h in one.items() for q, g in other.items() if h == g}
        assert places and all(p == q and 0 <= p < WINDOW for p, q in places)


def test_the_rightmost_of_equal_hashes_is_kept(spark):
    found = fingerprints(spark, ["same " * 30], gram=2, window=4)[0]
    assert sorted(found) == list(range(3, 29)) and len(set(found.values())) == 1


def test_odd_texts_have_defined_fingerprints(spark):
    texts = [None, "", " \t\n", "one", "one two", "one two", "日本 \U0001f600 café x y z", "w " * 200_000]
    found = fingerprints(spark, texts)
    assert [len(found[i]) for i in range(5)] == [0, 0, 0, 1, 1] and found[4] == found[5]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    f = fingerprint(F.col("text"))
    rows = docs.select(fingerprint_text(f).alias("s"), likeness(f, f).alias("own"), likeness(f, fingerprint(F.lit("one"))).alias("one")).collect()
    assert all(r.own == 1 for r in rows) and rows[0].s == "" and rows[3].s.endswith("@0")
    assert [r.one for r in rows[:5]] == [0, 0, 0, 1, 0]
    assert docs.limit(0).select(f).count() == 0


def cheapest(turns):
    """Cost, edits and result of the cheapest repair of (role, text, fault) turns, by search in order of cost and edits."""
    follows, speaker = {0: 2, 1: 2, 2: 3, 3: 2}, {2: "user", 3: "assistant"}
    heap, seen = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, i, at, out = heapq.heappop(heap)
        if i == len(turns) and at in (0, 3):
            return cost, edits, list(out)
        if (i, at) in seen:
            continue
        seen.add((i, at))
        to = follows[at]
        heapq.heappush(heap, (cost + 5, edits + "I", i, to, (*out, (speaker[to], ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            more = 5 if fault == "truncated" else 0
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, at, out))
            if fault not in ("blank", "duplicate"):
                heapq.heappush(heap, (cost + 1 + more, edits + "R", i + 1, to, (*out, (speaker[to], text))))
                if role[:1] == speaker[to][0]:
                    heapq.heappush(heap, (cost + more, edits + "K", i + 1, to, (*out, (role, text))))
                if role[:1] == "s" and at == 0:
                    heapq.heappush(heap, (cost + more, edits + "K", i + 1, 1, (*out, (role, text))))


def faults(turns):
    """Role, text and first fault of made-up turns in order."""
    seen, out = set(), []
    for role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        out.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"))
        seen.add((role, text))
    return out


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    rng = random.Random(5)
    talks = {}
    for c in range(300):  # made-up chat turns, most of them out of order
        roles = rng.choices(["user", "assistant", "system", "tool", "", "sys"], [5, 5, 2, 1, 1, 1], k=rng.randint(1, 12))
        talks[c] = [(r, rng.choice(["Yes.", "No!", "why", " ", f"Line {i}.", f"line {i}"])) for i, r in enumerate(roles)]
    rows = [(c, i, r, t, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, best string")
    repaired = repaired_turns(turns)
    found = {r.conversation: r for r in repair_reports(repaired).collect()}
    assert found.keys() == talks.keys()
    kept = {}
    for r in repaired.collect():
        kept.setdefault(r.conversation, []).extend([(r.role, r.text)] if r.edit != "D" else [])
    for c, said in talks.items():
        judged = faults(said)
        cost, edits, result = cheapest(judged)
        assert (found[c].cost, found[c].audit, kept[c]) == (cost, edits, result)
        assert found[c].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()
        assert [found[c].blank, found[c].duplicate, found[c].truncated] == [
            sum(j[2] == f for j in judged) for f in ("blank", "duplicate", "truncated")
        ]


def test_long_conversations_cross_batches_and_odd_ones_are_defined(spark):
    size = 25_000  # made-up turns, more than one Arrow batch
    rows = [(None, i, ["user", "assistant"][i % 2], f"Line {i}.") for i in range(size)]
    rows += [(2**60 + 1, None, "user", "Hello."), (2**60 + 1, 2**60 + 1, None, None), (7, 3, "assistant", "Yes."), (7, 9, "user", "No.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conversation: r for r in repair_reports(repaired_turns(turns)).collect()}
    assert (found[None].audit, found[None].gaps, found[None].illegal) == ("K" * size, 0, 0)
    assert (found[2**60 + 1].audit, found[2**60 + 1].gaps, found[2**60 + 1].blank) == ("DD", 0, 1)
    assert (found[7].audit, found[7].gaps, found[7].cost) == ("RR", 5, 2)
    assert repaired_turns(turns.limit(0)).count() == 0 and repair_reports(repaired_turns(turns.limit(0))).count() == 0


def test_orchard_search_finds_what_a_full_search_finds():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-9, 9, (40, 3))
    centroids[7] = centroids[31]
    vectors = rng.integers(-12, 12, (3000, 3))
    best, distance = nearest_centroids(vectors, centroids, neighbour_lists(centroids))
    apart = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def plain_clusters(vectors, k, rounds):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    rows, ids = np.stack(list(vectors.values())), list(vectors)
    centroids = np.stack([vectors[i] for i in order[:k]])
    for step in range(rounds + 1):
        apart = ((rows[:, None] - centroids) ** 2).sum(axis=2)
        best = apart.argmin(axis=1)
        for c in range(len(centroids) if step < rounds else 0):
            if (best == c).any():
                centroids[c] = rows[best == c].sum(axis=0) // int((best == c).sum())
    return {i: (int(b), int(d)) for i, b, d in zip(ids, best, apart.min(axis=1))}


@pytest.mark.parametrize("count", [3, 400])
def test_clusters_match_plain_k_means(spark, count):
    rng = np.random.default_rng(count)
    whole = {i: rng.integers(-200, 200, 4) for i in range(count)}
    rows = [(i, [float(x) / 4 + 0.1 for x in v], "x") for i, v in whole.items()]
    rows += [(-1, None, "x"), (-2, [1.0, None, 1.0, 1.0], "x"), (-3, [1.0], "x"), (-4, [float("nan")] * 4, "x"), (-5, [float("inf")] * 4, "x"), (-6, [1e300] * 4, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")
    found, centroids = clustered(table, size=4, scale=4.0, k=8, rounds=3)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == plain_clusters(whole, 8, 3)
    assert len(centroids) == min(count, 8)
    assert clustered(table.limit(0), size=4, scale=4.0)[0].count() == 0
