"""Convert raw documents into packed training sequences in five stages, each persisted as Parquet.

This file is part of ``metricloom.llm``. Each stage takes a SparkSession, the output of the previous stage, and the
source table directory. All stages except the last preserve the document schema.

All stages process texts without truncation, return empty output for empty input, and accept arbitrary extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, crc32, length, when, xxhash64

from metricloom.llm.frames import read_corpus_table
from metricloom.llm.jobs import MIXTURE, toxicity_model
from metricloom.llm.mixing import mix_documents
from metricloom.llm.packing import pack_documents
from metricloom.llm.secret_scan import MASK, redact_secrets
from metricloom.llm.simhash import drop_near_duplicates
from metricloom.llm.toxicity import drop_toxic
from metricloom.session import resolve_output_folder
from metricloom.sources.folders import exists, make_folder
from metricloom.sources.sinks import overwrite_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null text is treated as empty and long texts are scored in full. Duplicate rows are kept or dropped together, and
    extra columns are preserved.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the lowest doc_id in each SimHash cluster.

    Null and blank texts form a single cluster, as do duplicate rows. Long texts are fingerprinted in full.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for the masked texts.

    Long texts are scanned in full. Texts without secrets, null texts, duplicate rows and extra columns are preserved.
    """
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else redacted_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source, emitting zero to three copies of each document with its original doc_id.

    A null source is treated as a separate source and long texts are not truncated. Duplicate rows are sampled
    together, and extra columns are preserved.
    """
    return mix_documents(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1,024-token sequences. ``copy`` distinguishes chunks of duplicates.

    Null text yields only the end token, long texts are split into multiple chunks, and extra columns are dropped.
    """
    return pack_documents(docs, number_copies=True).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def _fingerprint(*tables: DataFrame) -> str:
    """Return a fingerprint of the tables' input files, based on their paths, sizes and modification times."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    first_row_dfs = (table.filter("_metadata.row_index = 0") for table in tables)
    return "_".join(
        str(df.agg(F.hex(bit_xor(file_hash))).first()[0]) for df in first_row_dfs
    )


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir`` and return the packed chunks. Empty input yields empty output.

    Each stage is written to a subdirectory of ``output``, which defaults to a new directory under
    ``spark.checkpoint.dir``. Rerunning with the same directory skips stages already completed from the same input
    files and overwrites the rest.
    """
    output_dir = resolve_output_folder(spark, output, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    labels = read_corpus_table(spark, sf_dir, "labels")
    for name, stage in STAGES:
        success_marker = f"{output_dir}/{name}/_made_from_{_fingerprint(docs, labels)}"
        if not exists(spark, success_marker):
            overwrite_table(stage(spark, docs, sf_dir), output_dir, name)
            make_folder(spark, success_marker)
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
