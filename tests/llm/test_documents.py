"""Corpus operators on small documents built here, compared with plain Python versions of their rules."""

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tripwright.llm.byte_bpe import SPLIT, encoded_documents, parsed, rank_file
from tripwright.llm.components import components
from tripwright.llm.frames import values_of
from tripwright.llm.length_histogram import length_histogram, length_quantile, truncated_totals
from tripwright.llm.mixing import mixed, source_rates
from tripwright.llm.ordinal_quality import fit_ratings, hashed_features
from tripwright.llm.personal_data import personal_spans, redacted_documents, span_list
from tripwright.llm.quality import judged_documents, kept_documents
from tripwright.llm.sharding import ranks, sharded
from tripwright.llm.simhash import near_duplicates, one_per_group, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `component` string, `size` string"
WORDS = "the harbour was quiet and a small boat came in with fish bread wool salt from far islands before noon".split()


def prose(rng, n):
    """Sentences of random everyday words."""
    out = []
    while len(out) < n:
        sentence = rng.choices(WORDS, k=rng.randint(5, 12))
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(out[:n])


def table(spark, texts, first=0):
    """Documents with extra columns whose names clash with those that operators work with."""
    rows = [(first + i, t, ["en", "de", None][i % 3], f"s{i % 4}", None if t is None else len(t), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts with nulls, blanks, repeats, very long ones and unusual characters."""
    rng = random.Random(4)
    return [None, "", " \t\n", "one", prose(rng, 80), prose(rng, 80), "a b c " * 4000, "x" * 5000, "naïve 😀 日本語 text\n\n  gaps ", prose(rng, 3000), "a b c " * 4000]


def test_statistics_match_a_plain_count(spark, odd_texts):
    texts = [*odd_texts, "a b c d a b c\nx y\nx y\n\n*#$", "a b c a b c a b"]
    got = {r[0]: r[1:] for r in judged_documents(table(spark, texts)).select("document.doc_id", "statistics.*", "base_failed", "kept").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + d for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert got[i][:5] == want
        base_failed, kept = got[i][-2:]
        assert base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (base_failed and kept)


def test_outliers_go_and_ordinary_documents_stay(spark):
    rng = random.Random(1)
    good = [prose(rng, rng.randint(60, 400)) for _ in range(300)]
    bad = [" ".join(w + "###" for w in prose(rng, 100).split()) for _ in range(20)]  # deliberately corrupted
    docs = table(spark, good + bad)
    kept = kept_documents(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & set(range(300, 320)) and len(ids) >= 297
    assert kept_documents(docs.limit(0)).count() == 0


def test_a_third_of_copied_junk_does_not_pass_for_the_norm(spark):
    rng = random.Random(10)
    good = [prose(rng, rng.randint(60, 400)) for _ in range(300)]
    junk = [w + "###" for w in prose(rng, 100).split()]  # deliberately corrupted
    near = [" ".join(junk[: 100 - i]) for i in range(40)]
    ids = {r.doc_id for r in kept_documents(table(spark, good + near + [" ".join(junk)] * 110)).collect()}
    assert max(ids) < 300 and len(ids) >= 297


def test_each_statistic_rejects_by_itself(spark):
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def words(n, size=5):
        return ["".join(rng.choices(letters, k=rng.randint(size - 2, size + 2))) for _ in range(n)]

    good = [" ".join(words(rng.randint(100, 300))) for _ in range(300)]
    phrase = words(45)
    odd = {  # made up, each unusual in one respect
        "word length": " ".join(words(200, 9)),
        "symbols": " ".join(w + "|" * (i % 4 == 0) for i, w in enumerate(words(200))),
        "repeats": " ".join(phrase + words(55) + phrase + words(55)),
        "capitals": " ".join(w.upper() if i % 3 == 0 else w for i, w in enumerate(words(200))),
        "punctuation": " ".join(w + ",." for w in words(200)),
    }
    found = judged_documents(table(spark, [*good, *odd.values()])).select("document.doc_id", "base_failed", "kept").collect()
    assert not any(r.base_failed for r in found)
    assert [name for i, name in enumerate(odd, 300) if any(r.doc_id == i and r.kept for r in found)] == []
    assert sum(r.kept for r in found) >= 297


def test_fingerprints_link_within_two_bits(spark, odd_texts):
    rng = random.Random(2)
    base = [prose(rng, 300) for _ in range(30)]
    texts = [*odd_texts, *base, *base[:5], *[t.replace("boat", "ship", 1) for t in base]]
    prints = [simhash(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = table(spark, texts)
    assert {r.id: r.component for r in near_duplicates(docs).collect()} == dict(enumerate(group))
    unnamed = table(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long"))
    left = one_per_group(docs.union(docs.limit(3)).union(unnamed))
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == sorted(set(group))
    assert left.columns == docs.columns and left.where("doc_id is null").count() == 1
    assert near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_do_not_replace_each_other(spark):
    rng = random.Random(12)
    first, other, third = (prose(rng, 200) for _ in range(3))
    rows = [(3, first), (5, first), (5, other), (5, other), (6, third), (6, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, one_per_group(docs).collect())) == sorted([(3, first), (5, other), (6, third)])


def test_long_chains_form_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_personal_data_is_found_and_masked(spark, odd_texts):
    # All addresses, numbers and keys are made up.
    cases = {
        "mail a.b@example.com_c@d.org now": "email:5:20,email:20:28",
        "😀 at 10.0.0.255 or 1.2.3.400": "ip:5:15",
        "card 4111 1111 1111 1111 and 4111 1111 1111 1112": "card:5:24",
        "call +1 (523) 555-1055, not +12": "phone:5:22",
        "@" * 2000 + "1" * 3000: "",
    }
    docs = table(spark, [*cases, *odd_texts])
    found = {r[0]: r[1] for r in personal_spans(docs).select("document.text", span_list(F.filter("spans", lambda s: s["base"]))).collect()}
    assert {t: found[t] for t in cases} == cases
    clean = redacted_documents(docs)
    texts = {r.doc_id: r for r in clean.collect()}
    assert clean.columns == docs.columns
    assert texts[1].text == "😀 at <IP> or 1.2.3.400" and texts[1].n_chars == len(texts[1].text)
    assert [texts[len(cases) + i].text for i in range(len(odd_texts))] == odd_texts
    assert redacted_documents(docs.limit(0)).count() == 0


def test_national_numbers_and_bare_keys_are_masked_by_their_context(spark):
    # All numbers and keys are made up.
    cases = {
        "please call (523) 555-1055 today": "please call <PHONE> today",
        "my phone: 523-555-1055.": "my phone: <PHONE>.",
        "log in with the key ghp_a8Kd02mXq7Lw93ZtB5vYc1RnE6uJh4Ts0PfG now": "log in with the key <SECRET> now",
        "on 2024-01-02 we sold 100 200 300 pieces": "on 2024-01-02 we sold 100 200 300 pieces",
        "see the-10-best-places-to-eat-in-town for more": "see the-10-best-places-to-eat-in-town for more",
        "call +1 (523) 555-1055 now": "call <PHONE> now",
        "the server 188.54.39.104 is up": "the server <IP> is up",
    }
    assert [r.text for r in redacted_documents(table(spark, list(cases))).orderBy("doc_id").collect()] == list(cases.values())


def test_tokens_equal_the_library_and_decode_exactly(spark, odd_texts):
    rng = random.Random(3)
    texts = [*odd_texts, *["".join(rng.choices("ab c\n'st 1é.😀　", k=60)) for _ in range(300)]]
    with open(rank_file(os.environ["TOKENIZER_DIR"]), "rb") as file:
        bpe = parsed(file.read())
    library = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    for row in encoded_documents(table(spark, texts), rank_file()).collect():
        want = library.encode_ordinary(texts[row.id] or "")
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in want) and row.n_tokens == len(want)
        assert bytes(row.decoded).decode() == (texts[row.id] or "")


def test_prefix_table_survives_appends_and_edits():
    with open(rank_file(), "rb") as file:
        bpe = parsed(file.read())
    rng, letters = random.Random(5), "the and of ing "
    for _ in range(60):
        data = "".join(rng.choices(letters, k=300)).encode()
        whole = bpe.extend([], data)
        assert bpe.extend(bpe.extend([], data[:140]), data) == whole
        at, removed = rng.randint(0, 290), rng.randint(0, 9)
        edited, new = bpe.edited(whole, data, at, removed, b"xyz the"[: rng.randint(0, 7)])
        assert edited == bpe.extend([], new)


def test_a_resting_tokenizer_keeps_only_its_words():
    with open(rank_file(), "rb") as file:
        bpe = parsed(file.read())
    ids = bpe.encode("some unheardofwordings and ungrammaticalities")
    assert bpe.prefixes and bpe.followers
    bpe.rest()
    assert not bpe.prefixes and not bpe.followers
    assert bpe.encode("some unheardofwordings and ungrammaticalities") == ids
    bpe.words.clear()
    assert bpe.encode("some unheardofwordings and ungrammaticalities") == ids


def test_sources_reach_their_shares(spark):
    rng = random.Random(6)
    texts = [prose(rng, 30 if i % 4 else 120) for i in range(4000)]
    docs = table(spark, texts)
    weights = {"s0": 1.0, "s1": 1.0, "s2": 2.0}
    mix = mixed(docs, source_rates(docs, weights)).cache()
    sizes = {r[0]: r[1] for r in mix.groupBy("source").agg(F.sum(F.length("text"))).collect()}
    assert set(sizes) == set(weights)
    for name, weight in weights.items():
        assert abs(sizes[name] / sum(sizes.values()) - weight / 4) < 0.03
    again = mixed(docs.repartition(7), source_rates(docs, weights))
    assert sorted(map(tuple, mix.collect())) == sorted(map(tuple, again.collect()))
    unnamed = docs.withColumn("source", F.lit(None).cast("string"))
    assert abs(mixed(unnamed, source_rates(unnamed)).count() - 4000) < 300
    assert mixed(docs.limit(0), source_rates(docs.limit(0))).count() == 0


def test_documents_without_an_id_draw_each_for_itself(spark):
    docs = table(spark, ["the same text"] * 4000).withColumn("doc_id", F.lit(None).cast("long")).withColumn("source", F.lit("s"))
    rates = spark.createDataFrame([("s", 0.5)], "source string, rate double")
    mix = mixed(docs, rates)
    assert abs(mix.count() - 2000) < 250 and mix.count() == mix.count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small partitions would be merged
    try:
        sizes = [r["count"] for r in mixed(docs, rates).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 0.5 * sum(sizes)


def test_shards_have_equal_bytes_and_gapless_slots(spark, odd_texts):
    rng = random.Random(7)
    texts = [*odd_texts[:6], *["copy " * 20] * 700, *[prose(rng, rng.randint(5, 60)) for _ in range(1400)]]
    placed = sharded(table(spark, texts), shards=5, carry=["doc_id"]).collect()
    assert sorted(r.document.doc_id for r in placed) == list(range(len(texts)))
    sizes = Counter()
    for r in placed:
        assert r.size == len((texts[r.document.doc_id] or "").encode()) + 1
        sizes[r.shard] += r.size
    mean = sum(sizes.values()) / 5
    assert set(sizes) == set(range(5)) and all(abs(s - mean) < 0.02 * mean for s in sizes.values())
    for shard in range(5):
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    assert sharded(table(spark, texts).limit(0), shards=5).count() == 0
    assert {r.shard for r in sharded(table(spark, texts[:1]), target_bytes=100).collect()} == {0}


def test_histogram_answers_every_limit(spark):
    rng = random.Random(8)
    lengths = [int(rng.paretovariate(0.7)) for _ in range(3000)]
    histogram = length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "n long")).cache()
    limits = [0, 1, 7, 1000, 1024, 5000, max(lengths), 10**12]
    assert truncated_totals(histogram, limits) == {k: sum(min(n, k) for n in lengths) for k in limits}
    assert length_quantile(histogram, 0.5) == sorted(lengths)[1499]
    row = histogram.where("n_tokens = 2").first()
    assert (row.documents, row.documents_from) == (lengths.count(2), sum(n >= 2 for n in lengths))
    assert length_histogram(histogram.select("n_tokens").limit(0)).count() == 0


def test_sources_alike_in_their_first_letters_are_told_apart(spark):
    names = [f"common_crawl_{i % 4}" for i in range(80)]
    docs = table(spark, ["same length"] * 80).drop("source").join(spark.createDataFrame(list(enumerate(names)), "doc_id long, source string"), "doc_id")
    placed = sharded(docs, shards=4, dimensions=["source"]).select("document.source", "shard").distinct().collect()
    assert len(placed) == 4 and len({r.shard for r in placed}) == 4
    values = spark.createDataFrame([(v,) for v in [*names, None, "", "\u00e9", "a"]], "value string").repartition(5)
    assert sorted((r["rank"], r["value"]) for r in ranks(values).collect()) == list(enumerate(sorted({*names, "", "\u00e9", "a"})))


def test_grades_hold_on_unseen_texts(spark):
    rng = random.Random(9)

    def text(grade):
        words = prose(rng, rng.randint(40, 200)).split()
        if grade == 1:
            words[len(words) // 2] = "scoundrel"  # made-up stand-in for an insult
        return " ".join(w.upper() + "!!" for w in words) if grade == 0 else " ".join(words)

    grades = [i % 3 for i in range(600)]
    docs = table(spark, [text(g) for g in grades])
    ratings = spark.createDataFrame([(i, g) for i, g in enumerate(grades[:300])] + [(1, None)], "doc_id long, grade int")
    model = fit_ratings(docs, ratings)
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    rated = docs.where("doc_id >= 300").select("doc_id", model.rate(F.col("text"), 2).alias("r")).collect()
    assert sum(round(r.r.expected) == grades[r.doc_id] for r in rated) >= 285
    blank = table(spark, [None, "", "  "]).select(model.rate(F.col("text"), 2).alias("r")).collect()
    assert all((r.r.expected, r.r.tail) == (0, 0) for r in blank)


def test_letters_count_in_texts_of_any_length():
    assert hashed_features("word 12345 ## " * 90_000).tolist() == hashed_features("word 12345 ## " * 60_000).tolist()


def test_digest_of_no_spans_is_that_of_empty_text(spark):
    row = personal_spans(table(spark, ["nothing here"])).select(F.sha2(span_list(F.col("spans")), 256)).first()
    assert row[0] == hashlib.sha256(b"").hexdigest()


def test_junk_in_small_sources_is_judged_by_its_language(spark):
    rng = random.Random(12)
    texts = [prose(rng, rng.randint(60, 400)) for _ in range(300)]
    junk = [" ".join(w + "###" for w in prose(rng, 100).split()) for _ in range(6)]  # deliberately corrupted
    rows = [(i, t, "en", "large") for i, t in enumerate(texts)]
    rows += [(300, junk[0], "en", "single"), *[(301 + i, t, "de", "small") for i, t in enumerate(junk[1:])]]
    kept = {r.doc_id for r in kept_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept & set(range(300, 306)) and len(kept) >= 297


def test_tables_written_with_bars_are_not_noise(spark):
    rng = random.Random(13)
    names = ["".join(rng.choices("aeinorst", k=rng.randint(2, 6))).capitalize() + "." * (i % 6 == 0) for i in range(2000)]
    cells = [n if i % 6 == 0 else n.lower() for i, n in enumerate(dict.fromkeys(names))]
    texts = [prose(rng, rng.randint(60, 400)) for _ in range(300)] + [" | ".join(cells[k : k + 80]) for k in range(0, 400, 80)]
    rows = [(i, t, "en", "s") for i, t in enumerate(texts)]
    kept = {r.doc_id for r in kept_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(kept) >= 302 and kept >= set(range(300, 305))


def test_masking_keeps_pace_with_many_addresses(spark):
    count = 60_000
    text = "".join(f"é{i} user{i}@example.org \U0001f600, " for i in range(count))  # made-up addresses
    docs = spark.createDataFrame([(1, text, len(text))], "doc_id long, text string, n_chars long")
    assert redacted_documents(docs).first().text == "".join(f"é{i} <EMAIL> \U0001f600, " for i in range(count))


def test_most_toxic_texts_are_told_from_good_ones(spark, data_root):
    """A quarter of the rated documents is held out; only texts with one of the insults can be recognised."""
    insults = r"\b(trash|pathetic|idiot|worthless|disgusting|stupid|clown|scum|loser|moron)\b"
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    ratings = labels.select("doc_id", grade.alias("grade"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit_ratings(docs, ratings.where(~held_out))
    rated = docs.join(ratings.where(held_out), "doc_id").select("grade", F.lower("text").rlike(insults).alias("insults"), model.rate(F.col("text"), 2).alias("r"))
    rows = rated.select("grade", "insults", (F.col("r.tail") >= 0.5).alias("kept")).collect()
    toxic, good = ([r.kept for r in rows if r.grade == g and r.insults == (g == 1)] for g in (1, 2))
    assert sum(toxic) <= 0.25 * len(toxic) and sum(good) >= 0.85 * len(good)


def test_a_batch_of_texts_is_not_turned_into_objects_at_once():
    column, taken = pa.array(["a", None, "bc", ""] * 200), []

    class Watched:
        def __len__(self):
            return len(column)

        def slice(self, at, size):
            taken.append(size)
            return column.slice(at, size)

    values = values_of(Watched(), 256)
    assert next(values) == "a" and taken == [256]
    assert [*values] == column.to_pylist()[1:]
