"""Personal data and secrets in texts, found by patterns and by weakly supervised votes.

Broad patterns propose spans. Four labelers vote on each span or abstain: the strict format, a
gazetteer of known values, the words before it, and its surroundings. Expectation-maximisation
estimates from the votes alone how reliable each labeler is and how likely each combination of votes
means personal data; a logistic regression trained on those likelihoods is the final span classifier.
Spans that satisfy the base rules are always kept; the classifier adds others. The wider patterns, for
national phone numbers and bare keys, match much else and have a classifier of their own.

Votes are computed within the row that holds the text. What training reads is the number of spans
per combination of votes, a table whose size the number of labelers bounds, not the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.frames import excerpts, frozen, let, packed, running, stored, text_blocks

BASE_KINDS = ("email", "ip", "card", "phone")
#: Wider patterns, for phone numbers without a country code and keys without a keyword, and the kind each reports.
WIDER = {"national": "phone", "key": "secret"}
KINDS = (*BASE_KINDS, "secret", *WIDER)
LABELERS = ("format", "gazetteer", "context", "surroundings")

#: The possessive quantifiers and the condition at the start (a run of allowed characters, or the end
#: of the match before) find the same spans as the plain patterns, in time linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?i)(?<![a-z0-9])(?:token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key|private[_-]?key)"
    r"[\"']?[\x20\t]{0,3}[:=][\x20\t]{0,3}[\"']?[A-Za-z0-9_./+~-]{8,}+",
    "national": r"(?<![\p{L}\p{N}+])(?<![0-9][\x20./()-])(?![0-9]++(?:\.[0-9]++){3})(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{2,4}(?:[\x20.-]?[0-9]{2,4}){1,3}"
    r"(?![\p{L}\p{N}]|[\x20./-][0-9])",
    "key": r"(?<![A-Za-z0-9_./+@=-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+(?![./@]\w)",
}
#: A text without this cannot hold the kind, which spares it the search.
NEEDS = {"email": "[@]", "ip": "[0-9][.][0-9]", "phone": "[+][0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "secret": "[:=]", "national": "[0-9]{2}[ )./-]", "key": "[A-Za-z0-9_-]{20}"}

#: Public suffixes, address blocks, card issuer prefixes and calling codes in common use.
GAZETTEER = {
    "email": r"(?i)[.](com|org|net|edu|gov|info|biz|io|eu|de|fr|es|it|nl|uk|us|ca|au|ch|at|be|pl|se|br|in|jp)$",
    "ip": r"^(?!0+[.]|127[.]|255[.]|22[4-9][.]|23[0-9][.])",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35|30[0-5]|36|38)",
    "phone": r"^[+](1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"(?i)^(token|secret|password|api[_-]?key|access[_-]?key)",
    "national": r"^[(]?(0[1-9]|[2-9][0-9]{2}[) ./-]+[2-9][0-9]{2}[ .-]?[0-9]{4}$)",
    "key": r"^(AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|sk[-_]|pk_|rk_|xox[abprs]-|hf_|npm_|eyJ)",
}
CONTEXT = {
    "email": r"(?i)(mail|contact|write to|reach)",
    "ip": r"(?i)(\bip\b|address|host|server|login)",
    "card": r"(?i)(card|visa|credit|payment|account)",
    "phone": r"(?i)(phone|call|tel|fax|mobile)",
    "secret": r"(?i)(auth|bearer|credential|login|config)",
    "national": r"(?i)\b(phone|call|tel|fax|mobile|cell|dial)",
    "key": r"(?i)(\bkey|token|secret|password|auth|bearer|credential|login)",
}


def strict(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern satisfies its rule."""
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:[.]|$)){4}$")
    if kind == "card":
        return let(digits, lambda d: F.when(F.length(d).between(12, 19), F.call_function("luhn_check", d)).otherwise(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "secret":
        return value.rlike(r"[0-9]") & value.rlike(r"[A-Za-z0-9_./+~-]{20,}$")
    if kind == "national":
        return F.length(digits).between(9, 11) & value.rlike(r"^[(]|^0[1-9]|^[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$")
    if kind == "key":
        return value.rlike("[A-Z]") & value.rlike("[a-z]") & value.rlike("(?:[0-9]++[^0-9]++){2}[0-9]") | value.rlike(GAZETTEER["key"])
    return F.lit(True)


def proposals(text: Column, kind: str) -> Column:
    """Every match of the kind's pattern, with its place in code points and the votes on it."""

    def vote(condition: Column, otherwise: int | None) -> Column:
        return F.when(condition, F.lit(1)).otherwise(F.lit(otherwise).cast("int"))

    def describe(value: Column, gap: Column, after: Column, end: Column) -> Column:
        valid = strict(kind, value)
        clean = F.regexp_replace(value, "[ -]", "") if kind == "card" else value
        joined = F.substring(gap, -1, 1).rlike(r"[\p{L}\p{N}]") | F.substring(after, 1, 1).rlike(r"[\p{L}\p{N}]")
        return F.struct(
            F.lit(kind).alias("kind"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            (valid if kind in BASE_KINDS else F.lit(False)).alias("base"),
            F.array(
                vote(valid, 0),
                vote(clean.rlike(GAZETTEER[kind]), 0),
                vote(F.substring(gap, -40, 40).rlike(CONTEXT[kind]), 0 if kind in WIDER else None),
                vote(~joined, 0),
            ).alias("votes"),
        )

    def placed(found: Column, gaps: Column) -> Column:
        lengths = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.length(gap) + F.length(value))
        return let(
            running(lengths, F.lit(0), lambda total, n: total + n), lambda e: F.transform(found, lambda value, i: describe(value, F.get(gaps, i), F.get(gaps, i + 1), F.get(e, i)))
        )

    pattern = PATTERNS[kind]
    none = F.array().cast("array<struct<kind:string,start:int,end:int,base:boolean,votes:array<int>>>")
    matches = let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, none).otherwise(let(F.split(text, pattern), lambda gaps: placed(found, gaps))),
    )
    return F.when(text.rlike(NEEDS[kind]), matches).otherwise(none)


def reliabilities(votes: DataFrame, rounds: int = 15) -> DataFrame:
    """``votes`` (kind, votes, n) with ``likely``, the probability that such spans are personal data.

    Labelers are taken to err independently. Each round re-estimates, from the current probabilities,
    how often each labeler says yes on personal data and on other spans, and how common personal data
    is among the spans of each kind. The table has a row for each kind and combination of votes, some
    hundreds at most, and is worked on by the driver.
    """
    rows = [(r["kind"], r["votes"], r["n"]) for r in votes.collect()]
    places = range(len(LABELERS))
    said = [sum(0.5 if v is None else v for v in cast) / len(LABELERS) for _, cast, _ in rows]
    likely = [max(0.02, min(0.98, share)) for share in said]

    def rate(part: float, whole: float) -> float:
        return (part + 1) / (whole + 2)

    for _ in range(rounds):
        yes = []
        for weights in ([n * p for (_, _, n), p in zip(rows, likely)], [n * (1 - p) for (_, _, n), p in zip(rows, likely)]):
            cast = [[(r[1][i], w) for r, w in zip(rows, weights) if r[1][i] is not None] for i in places]
            yes.append([rate(sum(w for v, w in c if v == 1), sum(w for _, w in c)) for c in cast])
        common = {
            k: rate(sum(n * p for (kind, _, n), p in zip(rows, likely) if kind == k), sum(n for kind, _, n in rows if kind == k)) for k in KINDS
        }

        def score(kind: str, cast: list[int | None]) -> float:
            total = math.log(common[kind] / (1 - common[kind]))
            for on, off, v in zip(*yes, cast):
                total += 0.0 if v is None else math.log(on / off) if v == 1 else math.log((1 - on) / (1 - off))
            return total

        likely = [1 / (1 + math.exp(-score(kind, cast))) for kind, cast, _ in rows]
    known = [(*row, p) for row, p in zip(rows, likely)]
    return votes.sparkSession.createDataFrame(known, "kind string, votes array<int>, n double, likely double")


def indicators(kind: Column, votes: Column) -> list[Column]:
    """The classifier's features: the kind, and each labeler's yes and no."""
    said = [F.coalesce(F.get(votes, F.lit(i)) == v, F.lit(False)) for i in range(len(LABELERS)) for v in (1, 0)]
    return [c.cast("double") for c in [*[kind == k for k in KINDS], *said]]


def train_classifier(spans: DataFrame) -> list[float]:
    """Weights of the span classifier, the intercept last, from spans (kind, votes) without labels."""
    counts = frozen(spans.groupBy("kind", "votes").agg(F.count("*").cast("double").alias("n")))
    if counts.isEmpty():
        return [0.0] * (len(KINDS) + 2 * len(LABELERS)) + [-1.0]
    known = reliabilities(counts)
    names = [f"f{i}" for i in range(len(KINDS) + 2 * len(LABELERS))]
    both = known.select(
        *[c.alias(n) for c, n in zip(indicators(F.col("kind"), F.col("votes")), names)],
        F.explode(
            F.array(
                F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("likely")).alias("weight")),
                F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("likely"))).alias("weight")),
            )
        ).alias("side"),
    ).select(*names, "side.*")
    table = VectorAssembler(inputCols=names, outputCol="features").transform(both)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50, standardization=False).fit(table)
    return [*map(float, model.coefficients), float(model.intercept)]


def personal_spans(docs: DataFrame, carry: Sequence[str] | None = None, *, text: str = "text") -> DataFrame:
    """Every document with the personal data in it.

    Returns ``document`` (a struct of the columns in ``carry``, default all) and ``spans``, an array of
    (kind, start, end, base) by start and then kind; places count code points and ``end`` is exclusive.

    Null and empty texts have no spans, repeated rows get equal ones, and an empty table gives an empty
    result. A text is searched whole, in time linear in its length.
    """
    t = F.coalesce(docs[f"`{text}`"], F.lit(""))
    found = stored(
        docs.select(packed(docs, carry).alias("document"), F.concat(*[proposals(t, k) for k in KINDS]).alias("found")), "spans"
    )
    votes = found.select(F.explode("found").alias("s")).select("s.kind", "s.votes")
    wider = F.col("kind").isin(*WIDER)
    narrow_weights, wider_weights = train_classifier(votes.where(~wider)), train_classifier(votes.where(wider))

    def score(span: Column, weights: list[float]) -> Column:
        total = F.lit(weights[-1])
        for w, x in zip(weights, indicators(span["kind"], span["votes"])):
            total += x * w
        return total

    def accepted(span: Column) -> Column:
        return span["base"] | (F.when(span["kind"].isin(*WIDER), score(span, wider_weights)).otherwise(score(span, narrow_weights)) > 0)

    def ranked(span: Column) -> Column:
        place = F.array_position(F.array(*[F.lit(k) for k in KINDS]), span["kind"])
        kind = F.coalesce(*[F.when(span["kind"] == k, F.lit(v)) for k, v in WIDER.items()], span["kind"])
        return F.struct(span["start"].alias("start"), place.alias("place"), span["end"].alias("end"), kind.alias("kind"), span["base"].alias("base"))

    spans = F.sort_array(F.transform(F.filter("found", accepted), ranked))
    return found.select("document", spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans give one mark."""

    def masked(found: Column, covered: Column, blocks: Column) -> Column:
        excerpt = excerpts(blocks)

        def piece(span: Column, i: Column) -> Column:
            done = F.coalesce(F.get(covered, i - 1), F.lit(0))
            mark = F.when(span["start"] >= done, F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))).otherwise("")
            return F.concat(excerpt(done, F.greatest(span["start"], done)), mark)

        rest = excerpt(F.get(covered, F.size(covered) - 1), F.length(text))
        return F.concat(F.array_join(F.transform(found, piece), ""), rest)

    ends = running(F.transform(spans, lambda s: s["end"]), F.lit(0), lambda a, b: F.greatest(a, b))
    done = let(spans, lambda found: let(ends, lambda covered: let(text_blocks(text), lambda blocks: masked(found, covered, blocks))))
    return F.when(F.size(spans) == 0, text).otherwise(done)


def redacted_documents(docs: DataFrame, *, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with personal data replaced in the texts, and the column ``length`` brought up to date if present."""
    found = personal_spans(docs, text=text).select("document", redacted(F.col("document")[text], F.col("spans")).alias("clean"))

    def column(name: str) -> Column:
        old = F.col("document")[name]
        if name == text:
            return F.col("clean").alias(name)
        if name == length:
            new = F.length("clean").cast(docs.schema[name].dataType)
            return F.when(F.col("clean") == F.col("document")[text], old).otherwise(new).alias(name)
        return old.alias(name)

    return found.select(*[column(c) for c in docs.columns])
