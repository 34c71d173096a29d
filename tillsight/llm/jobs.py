"""The operators applied to the tables of a folder, one job each."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.chat import format_conversations, learned_text, read_turns, text_content
from tillsight.llm.decontaminate import contamination
from tillsight.llm.fertility import BASE, MEASURES, quality_rules
from tillsight.llm.filter_audit import filter_interactions
from tillsight.llm.language_id import language_predictions
from tillsight.llm.language_model import document_scores
from tillsight.llm.mixing import mixed
from tillsight.llm.packing import pack_documents
from tillsight.llm.passages import repeated_passages
from tillsight.llm.samples import remainder
from tillsight.llm.search import ranked_search
from tillsight.llm.simhash import near_duplicates
from tillsight.llm.token_counts import token_counts
from tillsight.llm.toxicity import labelled_toxicity

WORD = r"[^\x20\x09-\x0D]+"


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over views named after the tables."""
    return Path(__file__).with_name("sql").joinpath(f"{name}.sql").read_text()


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and learned text, read back from its formatted text."""
    messages = conversations.select("conv_id", "turn", "role", text_content(F.col("text")).alias("content"))
    read = format_conversations(messages).withColumn("turns", read_turns(F.col("formatted")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (read.withColumn("learned", learned_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 1024."""
    counted = token_counts(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that benchmark items have too, and which items."""
    found = contamination(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document, and whether it passes the quality rules."""
    return (quality_rules(_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
            .select("doc_id", *BASE, "base_failed", "kept", *MEASURES, "misfits"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a fifth of them is never learned from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return (language_predictions(docs.select("doc_id", "text", (remainder(5) == 0).alias("held_out")), docs.filter(remainder(5) != 0))
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; the labels of a quarter of them are never learned from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return (labelled_toxicity(docs, _table(spark, data_dir, "labels"), remainder(4) != 2)
            .select("doc_id", (remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return pack_documents(_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10-likelihood of each document; a seventh of them is never learned from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return document_scores(docs.withColumn("held_out", remainder(7) == 2), remainder(7) != 2)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), top=50)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes; good ones come first beyond whole rounds."""
    sizes = _table(spark, data_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"))
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    weight = F.when(F.col("quality") == 1, 4.0).when(F.col("quality") == 0, 1.0).otherwise(2.0)
    return (mixed(sizes.join(labels, "doc_id", "left"), weight, weights=(5, 2, 1), share=1.5, epochs=2)
            .select("doc_id", "size", "source_size", "target", "taken"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order."""
    text, words = F.col("text"), F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    filters = {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return filter_interactions(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), filters, copies="E", part="source")
