"""URL filter: explicit rules first, and a classifier of character n-grams for all other addresses.

A rule names a host and the start of a path, and decides for the host and its subdomains; the longest
rule that fits wins. Where none fits, a logistic regression on hashed character n-grams of host and path
decides, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.frames import let, packed

ALLOW, BLOCK = "allow", "block"
FEATURES = 1 << 16

#: (verdict, host, start of the path)
RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def host_and_path(url: Column) -> Column:
    """(host, path) of a URL: the host in lower case, the path without query and fragment.

    Both are empty for null and for text without ``://``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return let(
        F.coalesce(rest, F.lit("")),
        lambda r: F.struct(
            F.translate(F.regexp_extract(r, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase).alias("host"),
            F.regexp_extract(r, r"^[^/?#]*([^?#]*)", 1).alias("path"),
        ),
    )


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(length, rule, verdict) of the longest rule that fits, or null."""
    fits = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")),
        )
        for v, h, p in rules
    ]
    return F.array_max(F.array(*fits))


def ngrams(host: Column, path: Column, sizes: Sequence[int] = (3, 4, 5)) -> Column:
    """Character n-grams of host and path, marked by which of the two they come from."""

    def of(text: Column, mark: str, n: int) -> Column:
        places = F.sequence(F.lit(1), F.length(text) - n + 1)
        grams = F.transform(places, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))
        return F.when(F.length(text) >= n, grams).otherwise(F.array().cast("array<string>"))

    bounded = F.concat(F.lit("^"), host, F.lit("$"))
    return F.concat(*[of(text, mark, n) for text, mark in ((bounded, "h:"), (path, "p:")) for n in sizes])


def with_features(urls: DataFrame, url: Column) -> DataFrame:
    """``urls`` with ``place`` (host and path) and the hashed n-grams in ``features``."""
    placed = urls.withColumn("place", host_and_path(url))
    grams = placed.withColumn("grams", ngrams(F.col("place.host"), F.col("place.path")))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True).transform(grams).drop("grams")


def train(labelled: DataFrame, penalty: float = 0.01) -> LogisticRegressionModel:
    """The classifier from a small table (url, blocked) with blocked 0 or 1; rows with a null label are left out."""
    rows = labelled.where("blocked is not null").select("url", F.col("blocked").cast("double").alias("label"))
    return LogisticRegression(regParam=penalty, maxIter=60, standardization=False).fit(with_features(rows, F.col("url")))


def judged_urls(
    pages: DataFrame,
    labelled: DataFrame,
    *,
    url: str = "url",
    carry: Sequence[str] | None = None,
    rules: Sequence[tuple[str, str, str]] = RULES,
) -> DataFrame:
    """``document`` (a struct of the columns in ``carry``, default all), host, path, rule and verdict.

    Null URLs and text without a scheme have an empty host and path and are left to the classifier, as
    is every URL that no rule fits. Repeated rows are judged alike; an empty table gives an empty result.
    """
    model = train(labelled)
    scored = model.transform(with_features(pages.select(packed(pages, carry).alias("document"), pages[f"`{url}`"].alias("url")), F.col("url")))
    rule = longest_rule(F.col("place.host"), F.col("place.path"), rules)
    learned = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return scored.withColumn("fit", rule).select(
        "document", "place.host", "place.path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict")
    )
