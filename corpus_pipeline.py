"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is written as Parquet and read back as the next stage's ``docs``.

Every stage processes texts without truncation and returns an empty table for empty input. Only
``doc_id`` and ``text`` are required: the first three stages pass all columns through unchanged,
regardless of column names or null values.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfprice.llm import jobs, packing, quality_classifier, quality_rules, simhash
from shelfprice.sources.storage import create_scratch_folder, scratch_scope
from shelfprice.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Rows are evaluated independently, so duplicates are either all kept or all dropped.
    """
    return quality_rules.filter_by_rules(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    The model is trained on the labelled input, because the rules leave too few negative examples.
    Rows are scored independently, null text is treated as empty, and the threshold is inclusive.
    """
    return quality_classifier.filter_by_score(docs, jobs.quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Texts without words form one group. Null ids sort last, ties are broken by row hash, and exact
    duplicate rows are kept once.
    """
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token ids, to a position in a training sequence.

    Null or empty text yields only the end token id. Every row is packed, regardless of its id.
    """
    return packing.pack_pieces(jobs.checksummed_pieces(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to a new folder named for its stage."""
    output_root = out_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
