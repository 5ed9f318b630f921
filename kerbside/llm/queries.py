"""The operations of this package over the stored tables of a folder.

Each function takes ``(spark, tables_folder)``, works on whole tables and whole texts, and
returns one row per document, page, conversation or neighbour.  Tokenizer files are looked up
in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from kerbside.llm import alignment, byte_pairs, chats, contamination, neighbours, packing, quality, repeated_passages, similar_sets, token_files, tokens, warc, whitening
from kerbside.llm.tables import written
from kerbside.sources.tables import read_table

OVER_LIMIT = 1024


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every document's sequences with their training batches."""
    return packing.pack(tokens.token_counts(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json")))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 1,024 tokens."""
    counted = tokens.token_counts(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > OVER_LIMIT)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def token_records(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids, written as record files and read back: place, count and checksum."""
    files = token_files.write_tokens(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_tokens(files).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages that occur elsewhere, and a digest of the rest."""
    cut = repeated_passages.remove_repeated(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def held_out(id: str = "doc_id"):
    """A fifth of all documents, by a checksum of their id, never teaches the classifier."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, documents: DataFrame, root: str) -> quality.Neighbours:
    return quality.learn(documents, read_table(spark, root, "labels").where(~held_out()))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it passes."""
    documents = read_table(spark, root, "documents")
    scored = quality.quality_scores(documents, quality_model(spark, documents, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page, written to web archives and read back through the capture index."""
    pages = read_table(spark, root, "pages")
    found = warc.read_captures(warc.write_index(warc.write_archives(pages)), pages)
    return found.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations hold: their turns, and the text to learn."""
    return chats.read_chats(chats.format_chats(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by nine tenths or more."""
    return similar_sets.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, similarity=0.9)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document; from a twentieth of its words on, it is contaminated."""
    found = contamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"))


def contaminated():
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how common their pairs are."""
    matched = alignment.aligned(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    stored = written(matched.withColumn("groups_sha256", digest).drop("groups"), "token-alignment")
    return alignment.with_counts(stored)


def text_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids, and of the bytes they decode to."""
    encoded = byte_pairs.encode_texts(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), decoded=True)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the 16 directions that the vectors differ in most, with how good the whitening is."""
    vectors = read_table(spark, root, "embeddings")
    model = whitening.learn_whitening(vectors)
    placed = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, model.explained if model else [])).cast("array<double>")
    return placed.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count if model else 0).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("place")].alias("explained"), F.lit(model.error if model else 0.0).alias("identity_error"))
