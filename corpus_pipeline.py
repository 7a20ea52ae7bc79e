"""From raw documents to packed training sequences.

STAGES lists the steps in order.  Each takes the session, the documents that its
predecessor kept and the data folder, which also holds ``labels`` and
``benchmark``.  ``run`` applies them to the folder's ``documents``; every stage's
result is written to the shared folder before the next one starts, so a lost
executor never sets the pipeline back by more than one stage.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import decontamination, jobs, line_dedup, packing, simhash_dedup, toxicity
from estatelens.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; null and empty texts stay."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~jobs.held_out())
    model = toxicity.fit(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return docs.where((toxicity.toxicity_score(docs["text"], model) < jobs.TOXIC_FROM) | (F.coalesce(docs["text"], F.lit("")) == ""))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that earlier ones have; n_chars follows the text."""
    kept = line_dedup.without_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each SimHash group: the one with the smallest id.

    Of rows that repeat both id and text, one stays.  Documents without an id are
    in no group; of those with equal texts, one stays.
    """
    groups = simhash_dedup.near_duplicates(docs, words_per_shingle=3, max_bits=2)
    first = stored(groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("n_rows")))
    rows_of = lambda chosen: docs.join(first.where(chosen).select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    kept = rows_of("n_rows = 1").union(docs.where("doc_id is null").dropDuplicates(["text"]))
    repeated = "n_rows > 1"
    return kept if first.where(repeated).isEmpty() else kept.union(rows_of(repeated).dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens, with its token ids."""
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    return packing.pack(packing.token_pieces(docs, vocabulary))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
