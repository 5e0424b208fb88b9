"""One job per corpus operator, each over a whole table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.llm.byte_bpe import Tokenizer, encoded_documents, rank_file, token_count
from tripwright.llm.frames import frozen
from tripwright.llm.length_histogram import length_histogram
from tripwright.llm.mixing import mixed, source_rates
from tripwright.llm.orchard import centroid_digest, clustered
from tripwright.llm.ordinal_quality import fit_ratings
from tripwright.llm.personal_data import BASE_KINDS, personal_spans, span_list
from tripwright.llm.prefix_forest import nearest
from tripwright.llm.quality import judged_documents
from tripwright.llm.sharding import sharded
from tripwright.llm.simhash import near_duplicates
from tripwright.llm.url_examples import labelled_urls
from tripwright.llm.url_filter import judged_urls


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that each source weighs the square root of its size."""
    docs = table(spark, tables_dir, "documents")
    return mixed(docs, source_rates(docs))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    judged = judged_documents(table(spark, tables_dir, "documents"), ["doc_id"])
    counts = [F.col("statistics")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("document.doc_id", *counts, "base_failed", "kept", "distance")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, and where each span lies."""
    found = personal_spans(table(spark, tables_dir, "documents"), ["doc_id"])
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(span_list(base), 256).alias("base_sha256")
    return found.select("document.doc_id", *map(count, BASE_KINDS), digest, span_list(F.col("spans")).alias("spans"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = encoded_documents(table(spark, tables_dir, "documents"), rank_file())
    return encoded.select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, and their order within each."""
    docs = table(spark, tables_dir, "documents")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    placed = sharded(docs.withColumn("text_crc32", crc), shards=8, carry=["doc_id", "text_crc32"])
    return placed.select(
        "document.doc_id",
        "size",
        "document.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many documents have each encoded length, with the totals for every context limit."""
    ids = Tokenizer(spark, rank_file()).encode(F.col("text"))
    return length_histogram(table(spark, tables_dir, "documents").select(token_count(ids).alias("n_tokens")))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document: 0 for poor text, 1 for fluent but toxic text, 2 for good text."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    model = fit_ratings(docs, labels.select("doc_id", grade.alias("grade")))
    rated = docs.select("doc_id", model.rate(F.col("text"), 2).alias("rated"))
    return rated.select("doc_id", F.col("rated.expected").alias("expected_grade"), F.col("rated.tail").alias("p_good"), (F.col("rated.tail") >= 0.5).alias("kept"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by the rules or else by the classifier."""
    labelled = spark.createDataFrame(labelled_urls(), "url string, blocked int")
    judged = judged_urls(table(spark, tables_dir, "pages"), labelled, carry=["page_id"])
    return judged.select("document.page_id", "host", "path", "rule", "verdict")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector with 64 components, and how tight that cluster and all of them are."""
    found, centroids = clustered(table(spark, tables_dir, "embeddings"), size=64, scale=64.0)
    placed = frozen(found)
    # One row for each centroid.
    tight = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = spark.createDataFrame([(i, centroid_digest(c)) for i, c in enumerate(centroids)], "cluster long, centroid_sha256 string")
    whole = F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0)))
    clusters = tight.join(digests, "cluster").withColumn("inertia", whole)
    return placed.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
