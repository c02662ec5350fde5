"""Prepare a corpus for training: one stage after another over whole tables.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which ``run``
writes as Parquet and hands to the next stage.  All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightwx.llm.language import keep_identified, train
from flightwx.llm.mixing import mix_documents
from flightwx.llm.near_copies import drop_near_copies
from flightwx.llm.packing import pack_documents
from flightwx.llm.personal_data import redact
from flightwx.llm.tables import Workspace, read_table
from flightwx.llm.tokens import tokenizer_file


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in some language; texts that are null or have no letters go."""
    return keep_identified(docs, train(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(Workspace(spark, "one-copy"), docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return redact(Workspace(spark, "redact"), docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents left out, kept or repeated so that sources reach their target weights."""
    return mix_documents(Workspace(spark, "mix"), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: one row per piece of a document, with its token ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_languages),
    ("near-copy removal", keep_one_copy),
    ("personal data removal", remove_personal_data),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``documents`` in ``folder``."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
