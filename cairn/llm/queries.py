"""The corpus jobs bound to stored tables: each function takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import (archives, bestfit, clustering, contamination, extraction, infill, language, lines, overlap, packing,
                       personal, quality, vectors)
from cairn.session import read_table, scratch_path


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer, by default the word-level one, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its lines at least ten documents share, and a digest of the rest."""
    kept = lines.drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to ZIP-packaged web archives and read back from them."""
    folder = scratch_path(spark, "web-archives")
    packages = archives.write_archives(read_table(spark, data_dir, "pages"), folder, min_revisit_bytes=0)
    return archives.read_archives(packages, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents kept by importance resampling towards those labelled good and harmless."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    kept = quality.resample(documents, read_table(spark, data_dir, "labels"))
    return kept.select("doc_id", "source", "log_weight", "noisy_weight")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that occurs in a document."""
    items = contamination.question_and_answer(read_table(spark, data_dir, "benchmark"))
    return contamination.find_leaks(read_table(spark, data_dir, "documents"), items)


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by nine tenths of shared three-word sequences."""
    groups = overlap.overlap_components(read_table(spark, data_dir, "documents"), width=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings grouped by cosines of 0.9 and more."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.9)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by format, a digest of those spans, and all spans."""
    found = personal.find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [personal.count_kind("base", kind).alias(f"n_{kind}") for kind in personal.FORMATS]
    return found.select("doc_id", *counts, F.sha2(personal.span_text(F.col("base")), 256).alias("base_sha256"),
                        personal.span_text(F.col("spans")).alias("spans"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, with text models trained on the labelled documents."""
    languages, model = language.train(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    return language.identify(read_table(spark, data_dir, "pages"), languages, model)


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into windows of 1024 byte-level tokens."""
    return bestfit.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the result and of the text rebuilt from it."""
    output = infill.fill_in_middle(read_table(spark, data_dir, "documents"))
    return output.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                         F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding of 64 components with the nearest of 16 centroids."""
    return clustering.cluster(read_table(spark, data_dir, "embeddings"))
