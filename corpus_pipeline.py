"""From raw documents to a tokenised training mixture, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``, so a failed run loses one stage at most:

1. quality rules drop documents whose statistics are outliers among their own kind;
2. of each group of near-duplicates, one document stays;
3. personal data and secrets in the texts give way to marks such as ``<EMAIL>``;
4. sources are mixed to their target weights, documents being repeated or left out by chance;
5. texts are encoded into byte-level BPE tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.llm.byte_bpe import Tokenizer, rank_file
from tripwright.llm.frames import stored
from tripwright.llm.mixing import mixed, source_rates
from tripwright.llm.personal_data import redacted_documents
from tripwright.llm.quality import kept_documents
from tripwright.llm.simhash import one_per_group


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Empty texts fail; null columns and repeated rows are fine."""
    return kept_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, by SimHash of three-word shingles within two bits."""
    return one_per_group(docs, width=3, max_bits=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with personal data and secrets masked. Null texts stay null."""
    return redacted_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents repeated so that each source weighs the square root of its size, in random order."""
    return mixed(docs, source_rates(docs), copy=None)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document of the mixture with ``ids``, its tokens as little-endian 32-bit integers."""
    tokenizer = Tokenizer(spark, rank_file())
    kept = [docs[f"`{c}`"] for c in docs.columns if c not in ("text", "ids")]
    return docs.select(*kept, tokenizer.encode(docs["text"]).alias("ids"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
