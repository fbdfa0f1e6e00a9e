"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, tables), where ``docs`` is what the stage before it kept and
``tables`` is the folder of input tables. All stages but the last return documents with the same
columns; only the first changes texts. Every result is stored as Parquet and read again, so a failed run loses one
stage at most and no plan spans two stages.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontamination import contaminated_passages
from tripmart.llm.mixing import mix_sources
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.quality import cleaned_documents
from tripmart.llm.token_files import read_token_files, token_digests, write_token_files
from tripmart.sources.workspace import shared_root


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules, without the boilerplate lines of their hosts."""
    kept = cleaned_documents(docs).where("verdict.kept")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, the one with the lowest id, of each class of near duplicates."""
    copies = near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    leaks = contaminated_passages(docs, benchmark).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them, some not at all."""
    taken = mix_sources(docs).where("epochs > 0").select("doc_id", "epochs").distinct()
    repeats = F.explode(F.sequence(F.lit(1), F.col("epochs")))
    return docs.join(taken, "doc_id").withColumn("epochs", repeats).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the documents as token id files; return place, length and checksum of each."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")
    folder = f"{shared_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, folder, tokenizer)
    return token_digests(read_token_files(spark, folder))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the result of the last."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
