"""Quality rules: reject documents whose statistics are outliers among their own kind.

Each document is measured (word lengths, symbols, repeated lines, repeated phrases, capitals and
punctuation). Documents of one language and source form a pool. The minimum covariance determinant
of each pool gives a centre and a spread that bad documents cannot distort, and documents far from
the centre by Mahalanobis distance are rejected.

The determinant is minimised by concentration steps: estimate the centre and covariance from the
current subset, keep the documents nearest to it, repeat. The first subset lies around the medians, and
documents with equal statistics count once, so that many copies of a bad text do not pass for the norm.
One step is one grouped aggregation for the estimates and one for the distance quantile; both combine
partially before they shuffle, so a pool that holds most of the corpus is no single task's work.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.frames import frozen, let, packed, stored, words_of
from tripwright.operators.lookup import bounded_broadcast

SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Transformed statistics, and the least standard deviation taken for each. Most documents have no
#: symbols or repeats at all, which leaves no spread to measure; these floors say what is negligible.
#: They are small enough for each statistic to reject a document by itself, within the base rule.
FEATURES = {"word_length": 0.1, "symbols": 0.04, "repeats": 0.12, "capitals": 0.06, "punctuation": 0.06}


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in ``words``."""

    def marked(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            ranked,
            lambda r: F.filter(
                r,
                lambda w, k: F.coalesce(F.get(r, k - 1)["h"] == w["h"], F.lit(False))
                | F.coalesce(F.get(r, k + 1)["h"] == w["h"], F.lit(False)),
            ),
        )
        starts = F.sort_array(F.transform(twice, lambda w: w["i"]))
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - at, F.lit(3)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(
        let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(marked(w)))
    )


def text_statistics(text: Column) -> Column:
    """Counts over one whole text, as a struct of longs."""

    def count(column: Column, name: str) -> Column:
        return column.cast("long").alias(name)

    def of(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return let(
            words_of(t),
            lambda words: F.struct(
                count(F.size(words), "n_words"),
                count(F.length(F.array_join(words, "")), "word_chars"),
                count(F.length(t) - F.length(F.regexp_replace(t, SYMBOLS, "")), "n_symbols"),
                count(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), "n_dup_lines"),
                count(repeated_window_words(words), "n_repeat_words"),
                count(F.length(t) - F.length(F.regexp_replace(t, r"\p{Lu}+", "")), "n_capitals"),
                count(F.length(t) - F.length(F.regexp_replace(t, r"\p{P}+", "")), "n_punctuation"),
                count(F.size(words) - F.size(F.array_remove(words, "|")), "n_bars"),
            ),
        )

    return let(F.coalesce(text, F.lit("")), of)


def features(s: Column) -> list[Column]:
    """The statistics on scales where ordinary documents are close to normally distributed.

    Bars that stand alone part the cells of a table. They are neither words nor noise.
    """
    chars = F.greatest(s["word_chars"] - s["n_bars"], F.lit(1))
    words = F.greatest(s["n_words"] - s["n_bars"], F.lit(1))
    return [
        F.log(chars / words),
        F.sqrt((s["n_symbols"] - s["n_bars"]) / chars),
        F.sqrt(s["n_repeat_words"] / words),
        F.sqrt(s["n_capitals"] / chars),
        F.sqrt(s["n_punctuation"] / chars),
    ]


def chi_square_cdf(x: float, df: int) -> float:
    """Chi-square distribution function, by the series of the incomplete gamma function."""
    if x <= 0:
        return 0.0
    a, half = df / 2, x / 2
    term = total = 1 / a
    for k in range(1, 1000):
        term *= half / (a + k)
        total += term
    return min(1.0, total * math.exp(a * math.log(half) - half - math.lgamma(a)))


def chi_square_quantile(p: float, df: int) -> float:
    """Inverse of :func:`chi_square_cdf`, by bisection."""
    low, high = 0.0, 500.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, df) < p else (low, mid)
    return high


def whitening(rows: DataFrame, subset: Column, share: float) -> DataFrame:
    """Per pool, the centre of the rows in ``subset`` and the inverse Cholesky factor of their covariance.

    ``share`` is the part of all rows that the subset holds; the covariance of the innermost share of
    a normal distribution is too small by a known factor, which is put right here.
    """
    p, floors = len(FEATURES), list(FEATURES.values())
    grow = share / chi_square_cdf(chi_square_quantile(share, p), p + 2) if share < 1 else 1.0
    x = [F.when(subset, F.get("x", F.lit(i))) for i in range(p)]
    out = rows.groupBy("pool").agg(
        *[F.avg(x[i]).alias(f"m{i}") for i in range(p)],
        *[F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i in range(p) for j in range(i + 1)],
    )
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") * grow + (floors[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest -= F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return bounded_broadcast(frozen(out.drop(*[f"c{i}{j}" for i in range(p) for j in range(i + 1)])), 100_000)


def with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance from the centre of their pool; null without a pool."""
    z: list[Column] = []
    for i in range(len(FEATURES)):
        rest = F.get("x", F.lit(i)) - F.col(f"m{i}")
        for k in range(i):
            rest -= F.col(f"l{i}{k}") * F.get("z", F.lit(k))
        z.append(rest / F.col(f"l{i}{i}"))
    joined = rows.join(estimates, "pool", "left").withColumn("z", F.array(z[0]))
    for step in z[1:]:
        joined = joined.withColumn("z", F.concat("z", F.array(step)))
    square = F.aggregate("z", F.lit(0.0), lambda total, v: total + v * v)
    return joined.select(*rows.columns, square.alias("distance"))


def median_start(rows: DataFrame) -> DataFrame:
    """Per pool, the medians and the spreads by median absolute deviation, in the form of :func:`whitening`."""
    p, floors = len(FEATURES), list(FEATURES.values())

    def median(x: Column) -> Column:
        return F.percentile_approx(x, 0.5, 10_000)

    centres = rows.groupBy("pool").agg(*[median(F.get("x", F.lit(i))).alias(f"m{i}") for i in range(p)])
    centred = rows.join(bounded_broadcast(frozen(centres), 100_000), "pool")
    spreads = [1.4826 * median(F.abs(F.get("x", F.lit(i)) - F.col(f"m{i}"))) for i in range(p)]
    return bounded_broadcast(
        frozen(
            centred.groupBy("pool").agg(
                *[F.first(f"m{i}").alias(f"m{i}") for i in range(p)],
                *[F.sqrt(spreads[i] * spreads[i] + floors[i] ** 2).alias(f"l{i}{i}") for i in range(p)],
                *[F.first(F.lit(0.0)).alias(f"l{i}{j}") for i in range(p) for j in range(i)],
            )
        ),
        100_000,
    )


def pool_estimates(rows: DataFrame, share: float, steps: int) -> DataFrame:
    """Minimum-covariance-determinant centre and spread of each pool of ``rows`` (pool, x)."""
    estimates = median_start(rows)
    for _ in range(steps):
        near = with_distance(rows, estimates)
        bound = frozen(near.groupBy("pool").agg(F.percentile_approx("distance", share, 10_000).alias("bound")))
        estimates = whitening(near.join(bound, "pool"), F.col("distance") <= F.col("bound"), share)
    return estimates


def judged_documents(
    docs: DataFrame,
    carry: Sequence[str] | None = None,
    *,
    text: str = "text",
    pools: Sequence[str] = ("lang", "source"),
    min_pool: int = 200,
    share: float = 0.6,
    steps: int = 4,
    tail: float = 1e-4,
) -> DataFrame:
    """Every document with its statistics and a verdict.

    Returns ``document`` (a struct of the columns in ``carry``, default all), ``statistics``,
    ``base_failed`` (under 50 words, or over half of the words in repeated three-word windows),
    ``distance`` (squared Mahalanobis distance) and ``kept``. A pool with fewer than ``min_pool``
    different documents is judged by its whole language, and where that is small too, by the whole
    corpus. ``share`` is the part of a pool taken as sound, so up to the rest of it may be bad; ``tail``
    is the part of a normal population that may be rejected.

    Null and empty texts have no words and fail the base rule, null languages and sources are values
    of their own, repeated rows are judged alike, and an empty table gives an empty result.
    """
    keys = [F.to_json(F.struct(*[docs[f"`{c}`"] for c in pools[:n]])) if n else F.lit("{}") for n in range(len(pools), -1, -1)]
    measured = stored(
        docs.select(
            packed(docs, carry).alias("document"),
            text_statistics(docs[f"`{text}`"]).alias("statistics"),
            F.array(*keys).alias("keys"),
        ).withColumn("x", F.array(*features(F.col("statistics")))),
        "quality",
    )
    s = F.col("statistics")
    failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])
    sound = frozen(measured.where(~failed).select("keys", "x").distinct())
    sizes = sound.select(F.explode(F.array_distinct("keys")).alias("pool")).groupBy("pool").count()
    large = frozen(sizes.where((F.col("count") >= min_pool) | (F.col("pool") == "{}")).select("pool"))

    levels = measured.select("keys").distinct().select("keys", F.posexplode("keys").alias("level", "pool"))
    chosen = levels.join(large, "pool").groupBy("keys").agg(F.min_by("pool", "level").alias("pool"))
    chosen = bounded_broadcast(frozen(chosen), 100_000)
    # A small pool is judged by its whole language or the whole corpus, so those are estimated from all their rows.
    used = bounded_broadcast(frozen(chosen.select("pool").distinct()), 100_000)
    members = sound.select(F.explode(F.array_distinct("keys")).alias("pool"), "x").join(used, "pool").distinct()
    estimates = pool_estimates(frozen(members), share, steps)
    placed = measured.join(chosen, "keys", "left").select("document", "statistics", "x", F.coalesce("pool", F.lit("{}")).alias("pool"))
    cutoff = chi_square_quantile(1 - tail, len(FEATURES))
    return with_distance(placed, estimates).select(
        "document",
        "statistics",
        failed.alias("base_failed"),
        "distance",
        (~failed & (F.col("distance") <= cutoff)).alias("kept"),
    )


def kept_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The documents that pass :func:`judged_documents`, with their own columns."""
    return judged_documents(docs, **options).where("kept").select("document.*")
