"""The text operators applied to whole tables, with their production settings.

Each function takes a session and the folder that holds the input tables.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontamination import contaminated_passages
from tripmart.llm.identifiers import find_identifiers, identifier_digests
from tripmart.llm.lexical_search import ranked_search
from tripmart.llm.line_templates import drop_recurring_lines
from tripmart.llm.mixing import mix_sources
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.ngram_scores import language_model_scores
from tripmart.llm.quality import quality_verdicts
from tripmart.llm.token_files import read_token_files, token_digests, write_token_files
from tripmart.llm.toxicity import fit_toxicity, score_toxicity
from tripmart.llm.warc import read_archives, write_archives
from tripmart.sources.workspace import shared_root


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table of the folder."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and a keep-or-reject verdict for every document."""
    return quality_verdicts(documents(spark, tables))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the weighted mix takes from every document."""
    return mix_sources(documents(spark, tables)).drop("epochs")


def token_file_digests(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token id files and return what the files hold of each.

    ``tokenizer`` is the path of a tokenizer file; by default the word-level vocabulary in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = f"{shared_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(documents(spark, tables), folder, Path(path).read_text("utf-8"))
    return token_digests(read_token_files(spark, folder))


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates(documents(spark, tables))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain passages of benchmark items, with the items."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return contaminated_passages(documents(spark, tables), benchmark)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out quarter of the labels."""
    docs = documents(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "toxic_spans")


def personal_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Personal identifiers in every document."""
    return identifier_digests(find_identifiers(documents(spark, tables)))


def texts_without_recurring_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(documents(spark, tables))


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model score of every document."""
    return language_model_scores(documents(spark, tables))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all web pages to WARC archives and return what the archives hold of each."""
    folder = f"{shared_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    records = read_archives(spark, folder, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
