"""The corpus operators applied to the text tables of a data folder.

Each function takes the session and the folder and returns one row per document
(or pair, piece or rank) with the figures that describe what its operator found.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import decontamination, language_id, license_scan, line_dedup, packing, prefix_trie
from estatelens.llm import secret_scan, simhash_dedup, source_mixing, substring_dedup, token_alignment, toxicity, vector_search
from estatelens.session import stored

TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _lines(text: str) -> Column:
    """Lines of a text; an empty one has none."""
    return F.when(F.col(text) == "", 0).otherwise(F.size(F.split(text, "\n")))


def held_out() -> Column:
    """A quarter of all documents, by id, that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item found in each."""
    return decontamination.leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by whole-number inner product, of every hundredth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    vector = next(f.name for f in vectors.schema if f.dataType.typeName() == "array")
    return vector_search.top_k(vectors.select("vec_id", F.col(vector).alias("vector")), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2,048 tokens."""
    vocabulary = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), vocabulary, with_ids=False)
    return packing.pack(pieces)


def learned_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity classifier, fitted on labelled documents outside the held-out quarter."""
    labels = _table(spark, data_dir, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit(_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    score = toxicity.toxicity_score(F.col("text"), learned_toxicity(spark, data_dir))
    scored = _table(spark, data_dir, "documents").select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, all spans, and a digest of those of the base rules."""
    base = len(secret_scan.BASE_RULES)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return secret_scan.find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count(r.kind) for r in secret_scan.BASE_RULES],
        F.sha2(text(F.filter("spans", lambda s: s["rank"] < base)).cast("binary"), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(~held_out()))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    cut = substring_dedup.without_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier ones have, with line counts before and after."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", _lines("text").alias("n_lines"))
    return line_dedup.without_repeated_lines(docs).withColumn("n_kept", _lines("text"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every document, filed as source/language/id."""
    docs = _table(spark, data_dir, "documents")
    part = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("unknown"))
    found = license_scan.file_licenses(docs.select(F.concat_ws("/", part("source"), part("lang"), part("doc_id")).alias("path"), "text"))
    return found.select(F.element_at(F.split("path", "/"), -1).try_cast("long").alias("doc_id"), "path", "license", "found_in", "cosine")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by SimHash."""
    groups = simhash_dedup.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 1, 2, 3 in turn, takes from every document."""
    mixed = source_mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "rate")


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer line up in every document, with a digest of the groups."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    vocabulary, model = (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()
    found = token_alignment.token_alignments(_table(spark, data_dir, "documents"), vocabulary, model)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return found.select("doc_id", *token_alignment.FIGURES, digest.alias("groups_sha256"))


def conversation_prefixes(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of ``conversations`` (conv_id and turns), with a digest of the
    ids of those that end there."""
    ends = stored(prefix_trie.endings(prefix_trie.paths(conversations)))
    trie = prefix_trie.prefix_trie(ends)
    ended = trie.where("end_id is not null").join(prefix_trie.ids_sha256(ends), "end_id")
    others = trie.where("end_id is null").withColumn("ids_sha256", F.lit(None).cast("string"))
    nodes = prefix_trie.prefixes(ended.unionByName(others))
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.drop("end_id").withColumn("ends_sha256", F.coalesce("ids_sha256", nobody)).drop("ids_sha256")
