"""The training-data operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.llm.decontaminate import contaminated
from factorlake.llm.exact_search import top_k
from factorlake.llm.jaccard_join import near_duplicate_classes
from factorlake.llm.labelled import held_out
from factorlake.llm.packing import packed
from factorlake.llm.quality import quality_scores
from factorlake.llm.repeated_lines import without_repeated_lines
from factorlake.llm.repeated_text import removal_report
from factorlake.llm.suffix_tree_lm import language_model_scores
from factorlake.llm.token_counts import token_counts
from factorlake.llm.toxicity import toxicity_scores
from factorlake.llm.training_order import write_training_order


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a suffix tree and a word model learned from six sevenths of them."""
    docs = table(spark, folder, "documents")
    scores = language_model_scores(docs, ~held_out(folds=7, fold=2))
    return scores.select("doc_id", held_out(folds=7, fold=2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    return removal_report(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its edit distance."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def shuffled_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Index of the token shards written in training order."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return write_training_order(table(spark, folder, "documents"), ranks)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_bins(spark: SparkSession, folder: str) -> DataFrame:
    """The 8,192-byte training sequence that each piece of a document is packed into."""
    docs = table(spark, folder, "documents")
    classes = near_duplicate_classes(docs).groupBy("doc_id").agg(F.min("component_id"))
    return packed(docs, clusters=classes)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_classes(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_k(table(spark, folder, "embeddings"), F.expr("vec_id % 20 = 0"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    return token_counts(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that every document loses to earlier ones, with a digest of the text that stays."""
    kept = without_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
