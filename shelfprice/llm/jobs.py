"""Jobs that run the LLM operators on a data directory's tables and report on every document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm import (
    bpe,
    edit_fingerprints,
    language_id,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    token_records,
)
from shelfprice.llm.batches import encode_utf8
from shelfprice.llm.chunks import resolve_tokenizer_path
from shelfprice.llm.token_ids import ID_TYPE
from shelfprice.sources.storage import create_scratch_folder
from shelfprice.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
RECORD_END_ID = 2
PACKING_END_ID = 0
SHARDS = 16
CONTEXT_TOKENS = 4096


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    columns = ["doc_id", *quality_rules.COUNTS, "base_failed", "kept"]
    return quality_rules.with_rule_verdicts(docs).select(columns)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_shards: int = SHARDS,
) -> DataFrame:
    """Write the documents to shards and return each document's shard and slot.

    ``grown_shard`` is the shard the document would be assigned to if one more shard were added.
    """
    output_path = out_dir or create_scratch_folder(spark, "shards")
    sharding.write_shards(
        read_table(spark, data_dir, "documents"), output_path, num_shards
    )
    assignments = sharding.read_shards(spark, output_path).select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("long") + 1).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
    )
    return assignments.withColumn(
        "grown_shard", sharding.shard_of("doc_id", num_shards + 1)
    )


def export_token_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as binary records, then read back their offsets, lengths and checksums."""
    output_path = out_dir or create_scratch_folder(spark, "records")
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    token_records.write_token_records(docs, output_path, tokenizer_path, RECORD_END_ID)
    return token_records.read_token_records(spark, output_path).select(
        "doc_id",
        "start",
        (F.length("token_bytes") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("token_bytes").alias("ids_crc32"),
    )


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces for packing and add a CRC32 of each piece's token ids."""
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(docs, tokenizer_path, PACKING_END_ID)
    return pieces.withColumn("ids_crc32", F.crc32("token_bytes"))


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every document piece to a training sequence."""
    pieces = checksummed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack_pieces(pieces.drop("token_bytes"))


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE and hash both the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.with_bpe_round_trip(
        docs, resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of near duplicates based on edit distance."""
    return edit_fingerprints.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def _is_holdout() -> Column:
    """Flag one id in five as held out. Their labels are excluded from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Fit the classifier on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return quality_classifier.fit_quality_model(
        read_table(spark, data_dir, "documents"), labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the quality classifier."""
    score = quality_classifier.quality_score(quality_model(spark, data_dir))
    docs = read_table(spark, data_dir, "documents")
    scored_docs = docs.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    predicted = F.col("score") >= quality_classifier.THRESHOLD
    return scored_docs.withColumn("predicted", predicted.cast("int"))


def document_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents exceeding the context window."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    return token_counts.with_token_counts(docs, tokenizer_path).select(
        "doc_id",
        F.length(encode_utf8("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. The labels of one id in four are held out for testing."""
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~is_holdout))
    flagged_docs = docs.select("doc_id", is_holdout.alias("held_out"), "text")
    return language_id.with_language(flagged_docs, model).drop("text")
