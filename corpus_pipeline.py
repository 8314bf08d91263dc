"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, documents, folder), works on all that the one before
it kept, and returns documents with the same columns; the last adds token ids.
`run` writes every stage's result below the shared checkpoint folder and reads
it again, so a lost executor never costs more than the stage at hand. All
stages accept null texts and ids, repeated rows, empty tables and further
columns of any name. Empty and null texts are clean.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import bpe, decontamination, repeats, similar_texts, toxicity
from retailstar.session import stage


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as `doc`, so that further columns may have any name, and a
    hash of id and text as `row`."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are toxic by a model of the labelled ones."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.toxicity_of(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    keyed = _keyed(docs)
    linked = similar_texts.link_similar_texts(keyed.select(F.struct("doc.doc_id", "row").alias("doc"), "doc.text"), id_col="doc")
    first = linked.where("doc = component_id").select("doc.row").distinct()
    return keyed.join(first, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that repeat anywhere; every document stays."""
    others = F.struct(*(c for c in docs.columns if c != "text"))
    cut = repeats.remove_repeats(docs.select(others.alias("doc"), "text"), id_col="doc", tidy=False)
    changed = {"text": F.col("kept"), "n_chars": F.when(F.col("n_removed") > 0, F.length("kept").cast("long")).otherwise(F.col("doc.n_chars"))}
    return cut.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth."""
    keyed = _keyed(docs)
    found = decontamination.find_contamination(keyed.select("row", "doc.text"), spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="row")
    spoilt = found.where("n_hit > 0 and 20 * n_hit >= n_words").select("row").distinct()
    return keyed.join(spoilt, "row", "left_anti").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text as `ids`, in place of any such column."""
    others = F.struct(*(c for c in docs.columns if c not in ("text", "ids")))
    coded = bpe.encode_documents(docs.select(others.alias("doc"), "text"), bpe.default_tokenizer(), id_col="doc")
    return coded.select("doc.*", F.col("decoded").alias("text"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "_"))
    return docs
