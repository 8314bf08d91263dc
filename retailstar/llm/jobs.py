"""Jobs over the tables of a corpus folder. Each takes (spark, folder), runs
one operator over a whole table and returns its result as a digest table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import bpe, clustering, copies, decontamination, embeddings, licenses, repeats, similar_texts, suffix_tree, token_files, toxicity, urls
from retailstar.session import scratch_path

#: Site sections to keep or drop: host, start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back and return each
    document's place, length and checksum."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), path, bpe.default_tokenizer())
    read = token_files.read_tokens(spark, path)
    return read.select("doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return digests of ids and text."""
    coded = bpe.encode_documents(_table(spark, folder, "documents"), bpe.default_tokenizer())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw the
    labels of one document in five."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))  # also without an id
    docs = _table(spark, folder, "documents")
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by a list of host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, folder, "pages"), rules)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link all nearly equal vectors; keep the first of each component."""
    linked = embeddings.near_duplicate_vectors(_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document; a document is contaminated when
    they make up a twentieth of its words."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 35 words that repeat; digest of what is left."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 % of their four-word shingles."""
    return similar_texts.link_similar_texts(_table(spark, folder, "documents"), size=4, percent=85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model that never saw one document
    in seven."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))  # also without an id
    docs = _table(spark, folder, "documents")
    model = suffix_tree.fit(docs.where(~held_out))
    scored = suffix_tree.score_texts(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are equal but for white space; keep the longest
    of each group."""
    found = copies.find_copies(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all vectors around eight centroids; digest of each centroid."""
    found = clustering.cluster_vectors(_table(spark, folder, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
