"""From raw documents to packed training sequences: good texts, known languages, no boilerplate, no copies.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written before the next one reads it.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restshred.llm import language_id, line_dedup, near_dups, packing, quality
from restshred.llm.queries import tokenizer_file
from restshred.llm.staging import staged
from restshred.sources.tables import read_table

#: Cosine with the nearest language profile that a text of ten words or more in that language exceeds.
LEAST_RESEMBLANCE = 0.15


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and lie within the usual range of their language and source."""
    return quality.keep_good(docs)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text resembles a language of the corpus; unlabelled ones get its label. Others go."""
    judged = language_id.identify(docs, language_id.learn_profiles(docs))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_RESEMBLANCE)
    return judged.where(known).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many of its documents."""
    return line_dedup.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dups.one_of_each_class(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of up to 4096, one row for each piece of a document."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("language", known_language),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after another, over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir))
    return docs
