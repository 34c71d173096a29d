"""A training corpus from raw documents, stage by stage.

Each stage reads the documents that the one before it wrote and decides about all
of them.  ``run`` applies the stages to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.decontaminate import decontaminated
from tillsight.llm.language_id import UNKNOWN, language_predictions
from tillsight.llm.packing import pack_documents
from tillsight.llm.passages import without_repeats
from tillsight.llm.simhash import near_duplicates
from tillsight.llm.stored import stored


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a language: texts without any letter go."""
    named = docs.withColumnsRenamed({c: f"_{c}" for c in docs.columns if c in ("lang_pred", "score")})
    kept = language_predictions(named, docs).filter(F.col("lang_pred") != UNKNOWN).drop("lang_pred", "score")
    return kept.toDF(*(c.removeprefix("_") if c not in docs.columns else c for c in kept.columns)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates, once."""
    groups = near_duplicates(docs, shingle=4, max_bits=4)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    # rows without doc_id can't name a group, so they stay
    return kept.unionByName(docs.filter("doc_id is null")).select(*docs.columns)


def without_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has too."""
    return without_repeats(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't contaminated with benchmark items, without single passages of them."""
    return decontaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def in_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and their place in sequences of 2048 tokens."""
    return pack_documents(docs.select("doc_id", "text"), with_ids=True)


STAGES = [
    ("language ID", in_known_language),
    ("SimHash near-dedup", without_near_duplicates),
    ("substring dedup", without_shared_passages),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", in_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the documents that all stages keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
