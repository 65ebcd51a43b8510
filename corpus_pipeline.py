"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, as a Parquet table in the cluster's shared
folder, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import near_duplicates, packing, personal_data, quality, site_lines
from civicflow.llm.tables import stored
from civicflow.session import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted again."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the trees fitted on the labelled ones."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, tables_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents without lines that many sites share."""
    return _measured(site_lines.remove_boilerplate(docs).drop("removed_lines"))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return near_duplicates.one_of_each(docs)


def mask_personal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents with personal data generalised or removed."""
    return _measured(personal_data.mask_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the documents in ``tables_dir``; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
