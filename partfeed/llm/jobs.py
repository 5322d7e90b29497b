"""Ready-to-run jobs over a folder of ``documents``, ``pages``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partfeed.llm import decontamination, host_rules, line_dedup, merkle, mixing, quality, simhash, token_counts, toxicity
from partfeed.llm import url_filter, warc, whitening
from partfeed.llm.documents import located
from partfeed.llm.samples import held_out
from partfeed.session import shared_dir

TOKEN_LIMIT = 512


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels that models may learn from; one document in three is kept for testing."""
    return table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: SimHash over 3-word shingles, linked at up to 2 bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.withColumns({"held_out": held_out(F.col("doc_id")), "predicted": (F.col("score") >= threshold).cast("int")})


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, with the offending sentences; toxic from a score of 0.7."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train(docs, training_labels(spark, data_dir))
    return _judged(toxicity.score(docs, model), toxicity.THRESHOLD).select("doc_id", "held_out", "score", "predicted", "offending")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality; good from a score of 0.5."""
    docs = table(spark, data_dir, "documents")
    model = quality.train(docs, training_labels(spark, data_dir))
    return _judged(quality.score(docs, model), 0.5).select("doc_id", "held_out", "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 5, 2, 1 takes, and the shards that hold them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    taken = F.col("mix.size") * F.size("mix.places")
    return mixing.mix(docs, F.col("words")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"), "mix.places"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, and whether they are more than a context of 512 tokens holds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.prefix_token_counts(table(spark, data_dir, "documents"), tokenizer)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark passages, and of which items."""
    found = decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 50 words or more that another document has too."""
    return line_dedup.dedup_lines(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index the captures, and read every record back through the index."""
    folder = located(spark, f"{shared_dir(spark)}/llm/archive-{uuid.uuid4().hex}")
    captures = warc.write_archives(table(spark, data_dir, "pages"), folder)
    read = warc.read_archives(warc.index_captures(captures, folder), folder)
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload_matches")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, by their own counts and by the failures of their source."""
    return host_rules.judge(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates on the four strongest components."""
    white = whitening.whitened_components(table(spark, data_dir, "embeddings"), components=4)
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def audited_documents(docs: DataFrame, received_text: Column) -> DataFrame:
    """Every document's place in the manifest of all, and whether its received text is the one that was hashed."""
    found = merkle.audit(docs, {"text": received_text})
    proof = F.sha2(F.array_join(F.flatten("proof"), "").cast("binary"), 256).alias("proof_sha256")
    return found.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified")
