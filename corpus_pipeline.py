"""From raw documents to packed training sequences, in five stages.

``run(spark, data_dir)`` applies the stages to ``<data_dir>/documents.parquet``. Each takes all
documents that the one before kept, as stored; a run that failed goes on from the last
complete stage if it is called with the same ``target``. Stages can also be called alone.
They need the columns of ``documents`` and leave others out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.decontamination import find_benchmark_passages
from riskflow.llm.packing import pack_documents
from riskflow.llm.personal_data import redact_personal_data
from riskflow.llm.quality import fit_quality_model, judge_quality
from riskflow.llm.simhash import simhash_groups
from riskflow.llm.tables import read_table
from riskflow.session import run_dir, scratch_tables
from riskflow.sources.tables import TableStore

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject: too short, too repetitive, or judged bad
    by a model of the labelled documents. Null and empty texts go."""
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return judge_quality(docs.select(*COLUMNS), model, name="verdict").filter("verdict.kept").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, and of
    several texts with that id the one with the least digest. Documents without an id are
    grouped by their texts like all others, and kept if their group has no id."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    key = F.struct(F.isnull("doc_id").alias("nameless"), F.col("doc_id").alias("id"), digest.alias("digest"))
    own = docs.select(*COLUMNS, key.alias("key"))
    chosen = simhash_groups(own, id_col="key").select(F.col("component_id").alias("key")).distinct()
    # Repeated rows go first, so that no key is frequent when the rows are joined.
    return own.dropDuplicates(["key"]).join(chosen, "key", "left_semi").select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, small edits included."""
    found = find_benchmark_passages(docs.select(*COLUMNS), read_table(spark, data_dir, "benchmark"), name="leaks")
    return found.filter(F.size("leaks") == 0).select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind. All documents stay; ``n_chars`` follows the new text."""
    return redact_personal_data(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048, each piece with its token ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return pack_documents(docs, f.read())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The packed pieces of all documents that pass.

    Every stage's result is stored under ``target``, by default a new folder; stages that are
    complete there are not run again. What a stage stores besides goes when it ends.
    """
    store = TableStore(spark, root=target or run_dir(spark, "corpus-pipeline"))
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        table = name.replace(" ", "_")
        if store.exists(table):
            docs = store.read(table)
        else:
            with scratch_tables(spark):
                docs = store.overwrite(stage(spark, docs, data_dir), table)
    return docs
