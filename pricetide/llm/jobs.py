"""Jobs over the text tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import (
    alignment,
    bpe,
    chats,
    covertree,
    language,
    licenses,
    lines,
    mixing,
    multiindex,
    prefixes,
    simhash,
    toxicity,
    warc,
)
from pricetide.sources.tables import read_table
from pricetide.storage import new_run_folder


def _held_out(parts: int, part: int) -> F.Column:
    """Whether a document belongs to the fold that training must not see."""
    fold = F.crc32(F.col("doc_id").cast("string")) % parts == part
    return F.coalesce(fold, F.lit(False)).alias("held_out")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one document in four is held out of training."""
    docs = read_table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~_held_out(4, 2)))
    found = language.identify_language(docs, model)
    return found.select("doc_id", _held_out(4, 2), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one document in three is held out of training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~_held_out(3, 1))
    model = toxicity.fit_toxicity(docs, labels)
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", _held_out(3, 1), "score", "predicted")


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them.

    The tokenizer file lies in the folder that ``TOKENIZER_DIR`` names, unless given by path.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))
    coded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate class it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of cosine 0.9 or more to each other: link counts, classes and the vector kept."""
    return covertree.near_duplicates(read_table(spark, folder, "embeddings"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest inner product with every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return multiindex.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def web_archive_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC files and found again in their merged capture index."""
    stored = new_run_folder(spark, "web_archives")
    warc.write_archives(read_table(spark, folder, "pages"), f"{stored}/archives")
    warc.index_archives(spark, f"{stored}/archives").write.parquet(f"{stored}/runs")
    captures = warc.merge_runs(spark.read.parquet(f"{stored}/runs"))

    def page(name: str) -> F.Column:
        number = F.substring_index(name, ":", -1)
        return F.when(number != "", number).cast("bigint")

    return captures.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "url_key",
        "captured",
    )


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that earlier documents have already."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_recurring_lines(docs)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in a mix in which each source weighs as much as it has documents."""
    return mixing.mix(read_table(spark, folder, "documents").select("doc_id", "source"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    docs = read_table(spark, folder, "documents")
    return licenses.scan_licenses(docs.select("doc_id", "text")).drop("text")


def token_alignment(
    spark: SparkSession,
    folder: str,
    first: str = "byte_bpe_50k.json",
    second: str = "piece_bpe_32k.model",
) -> DataFrame:
    """How the tokens of two tokenizers lie on every document, and how firm their links are.

    Both files lie in the folder that ``TOKENIZER_DIR`` names, unless given by path.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokenizers = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, second), "rb") as file:
        model = file.read()
    aligned = alignment.align(docs, bpe.read_vocabulary(os.path.join(tokenizers, first)), model)
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    stored = f"{new_run_folder(spark, 'token_alignment')}/aligned"
    aligned.withColumn("groups_sha256", digest).drop("text", "groups").write.parquet(stored)
    weighed = alignment.weigh_links(spark.read.parquet(stored))
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return weighed.select("doc_id", *[F.col(c).cast("long") for c in counts], "groups_sha256")


def prefix_savings(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """What reading each shared conversation prefix only once would save, per node of their trie.

    ``members`` names conversations that may have no turns. ``ends_sha256`` is the digest of the
    ids of the conversations that end at the node.
    """
    nodes, ends = prefixes.prefix_trie(conversations, members)
    digests = prefixes.digest_members(ends)
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    found = nodes.join(digests, ["conv_id", "depth"], "left").withColumn("depth", F.col("depth").cast("long"))
    return found.select(*nodes.columns, digest)


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of every formatted conversation, its turns and the text to learn from it.

    All are taken from the formatted text: the turns are read back from it, the text to learn lies
    under its loss mask.
    """
    formatted = chats.format_chats(conversations)
    learned = chats.learned_text(F.col("formatted"), F.col("turns"))
    read = formatted.select("*", chats.read_chats(F.col("formatted")).alias("read"), learned.alias("learned"))
    every = F.transform("read", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(every, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
