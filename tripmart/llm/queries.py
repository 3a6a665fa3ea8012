"""Ready-made corpus jobs over a folder of tables.

Each function takes the session and a folder with the tables ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings``, applies one operator of
this subpackage to the whole table and returns one row per document, page or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    centroid_drift,
    gated_lm,
    language_ppm,
    latent_leaks,
    line_rules,
    merkle,
    pairwise_quality,
    repeated_lines,
    shingle_join,
    token_files,
    unigram_counts,
    warc,
    word_bpe,
)
from tripmart.llm.encoding import tokenizer_file
from tripmart.llm.storage import scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A fixed fold number from the key's text."""
    return F.crc32(F.col(key).cast("string")) % folds


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the line rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_rules.judge_texts(docs).drop("text", "clean_text")


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of one fold in four are held out of the fit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 4) != 2)
    scored = pairwise_quality.score_quality(docs, pairwise_quality.fit_quality(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold in three is held out of the learning."""
    docs = read_table(spark, folder, "documents")
    trees = language_ppm.learn_languages(docs.where(fold("doc_id", 3) != 1))
    predicted = language_ppm.predict_languages(docs.select("doc_id", "text"), trees)
    return predicted.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of word-BPE tokens of every document, and digests of its ids and its decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return word_bpe.encoding_digests(docs, tokenizer_file(WORD_TOKENIZER)).drop("text")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's byte-BPE ids to token files and describe what the files hold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    target = scratch_folder(spark, "tokens")
    token_files.write_tokens(docs, target, tokenizer_file(BYTE_TOKENIZER), END_OF_DOCUMENT)
    return token_files.token_checksums(spark, target)


def counted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document, to size a training run before encoding."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return unigram_counts.count_tokens(docs, unigram_counts.piece_scores(tokenizer_file(PIECE_TOKENIZER))).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, repeated payloads as revisits, and list the records read back.

    Every stored payload is compared with the length and digest in its header.
    """
    warc.register(spark)
    target = scratch_folder(spark, "archives")
    warc.records_of_pages(read_table(spark, folder, "pages")).write.format("warc").mode("append").save(target)
    headers = "record_type string, record_id string, payload_digest string, payload_length long, refers_to string"
    records = spark.read.format("warc").option("verify", "true").schema(headers).load(target)
    number = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(
        number("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def scored_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a language model; one fold in seven is held out of the learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    scored = gated_lm.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document: 85 % of its runs of four words are shared."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return shingle_join.near_duplicates(docs, size=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains, word for word or paraphrased."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return latent_leaks.find_leaks(docs, read_table(spark, folder, "benchmark"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding after ten rounds of k-means with eight centroids, and how tight the clusters are."""
    return centroid_drift.described_clusters(*centroid_drift.cluster_vectors(read_table(spark, folder, "embeddings")))


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Hash of every document, its proof up to the root of the table, and whether the proof holds.

    One document in seven is checked as if someone had changed its ``n_chars``, which the proof must reveal.
    """
    docs = read_table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    leaf = merkle.record_hash(columns)
    changed = merkle.record_hash([F.col(c) + 1 if c == "n_chars" else c for c in columns])
    seen = F.when(fold("doc_id", 7) == 0, changed).otherwise(leaf)
    proven = merkle.with_proofs(docs.select("doc_id", "lang", leaf.alias("leaf"), seen.alias("seen")), "leaf", "lang", "doc_id")
    folded = proven.select("doc_id", "leaf", "subroot", "root", merkle.path_digest("path"), merkle.folded("seen", "path"))
    folded = folded.toDF("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root")
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them earlier documents hold, and a digest of the text without those."""
    return repeated_lines.line_digests(read_table(spark, folder, "documents"))
