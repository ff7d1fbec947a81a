"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; :func:`run` stores every
stage's result and hands it to the next. All stages but the last keep the columns of ``documents``;
the mix adds each document's place in it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import bpe, language, lines, mixing, simhash
from pricetide.sources.tables import read_table
from pricetide.storage import new_run_folder


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, such as those without a letter."""
    model = language.fit_languages(docs)
    if not model.families:
        # Nothing to learn from: no document has a language.
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(docs.withColumn("row", F.struct(*docs.columns)), model)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("row.*")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier document has, and documents of which nothing is left."""
    found = lines.drop_recurring_lines(docs)
    cleaned = found.where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("lines_dropped") == 0, F.col("n_chars")).otherwise(F.length("text"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Documents are told apart by id and text, so different texts that share an id all stay.
    """
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("doc"), "text")
    groups = simhash.near_duplicates(rows.select("key", "text"), id_col="key")
    first = groups.select(F.col("component_id").alias("key")).distinct()
    return rows.drop("text").join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Interleave all documents, each source spread evenly by its size.

    Stored tables don't keep the order of their rows, so ``mix_place`` numbers them: training reads
    the documents in that order.
    """
    return mixing.mix(docs).select(*docs.columns, "mix_place")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and its place in the mix; ``TOKENIZER_DIR`` names the tokenizer's folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = bpe.encode(docs, bpe.read_vocabulary(path))
    ids = F.size("token_ids").alias("n_tokens")
    return coded.select("mix_place", "doc_id", "lang", "source", ids, "token_ids")


STAGES = [
    ("language", keep_identified),
    ("lines", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    stored = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{stored}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
