"""Queries that run each corpus operator on a directory of tables, hashing large outputs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.llm.corpus import read_table
from sirenlake.llm.divergence import audit_sources
from sirenlake.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from sirenlake.llm.fill_in_middle import fill_in_middle, restore_text
from sirenlake.llm.line_dedup import dedup_lines
from sirenlake.llm.mixing import mix_sources
from sirenlake.llm.near_dedup import SimilarityConfig, find_near_duplicates
from sirenlake.llm.packing import tokenize_and_chunk, pack_pieces
from sirenlake.llm.quality import score_quality
from sirenlake.llm.quality_classifier import classify_quality, train_quality
from sirenlake.llm.substring_dedup import dedup_passages
from sirenlake.llm.suffix_dedup import dedup_bytes
from sirenlake.llm.toxicity import score_toxicity, train_toxicity

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mixture."""
    mixture = mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, max_epochs=3
    )
    return mixture.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances to its language reference and filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return score_quality(docs).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "char_distance", "word_distance"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document chunk in the packed training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents, with a checksum of each chunk's token ids. The tokenizer is loaded from
    `tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = tokenize_and_chunk(
        docs, tokenizer_file, window=SEQUENCE_TOKENS, end_id=END_ID
    ).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(chunks_df, window=SEQUENCE_TOKENS)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a three-word shingle similarity threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=3, threshold=0.85))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per document, the removal of 50-byte substrings found in an earlier document."""
    return dedup_bytes(read_table(spark, data_dir, "documents"), window=50).select(
        "doc_id",
        "n_bytes",
        _total_removed_length(),
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per document, the removal of 35-word passages duplicated in the corpus."""
    return dedup_passages(read_table(spark, data_dir, "documents"), window=35).select(
        "doc_id",
        "n_words",
        _total_removed_length(),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and cluster within its label, at a cosine threshold of 0.98."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(embeddings, SearchConfig(min_cosine=0.98))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of them from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = score_toxicity(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the output and restored text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fill_in_middle(docs).select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from others in its language and its ten most distinctive terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the quality classifier, holding out 25% of them from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scored_df = classify_quality(docs, model, threshold=0.7)
    negative_rules = F.array_join("objections", "; ").alias("objections")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", negative_rules
    )


def _total_removed_length() -> Column:
    total = F.aggregate("spans.length", F.lit(0).cast("long"), lambda acc, x: acc + x)
    return total.alias("n_removed")
