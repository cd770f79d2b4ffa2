"""From raw documents to packed training sequences: filter, clean, deduplicate, redact and pack.

Each stage consumes the full output of the previous one. Intermediate results are materialized as
Parquet in shared storage, so losing an executor does not trigger recomputation of earlier stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import jaccard, line_rules, packing, quality, secret_scan
from tallymill.llm.frames import materialize
from tallymill.llm.queries import TOKENIZER_FILE, read
from tallymill.llm.shingles import SimilarityConfig
from tallymill.llm.vocabularies import resolve_vocabulary_path
from tallymill.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, using the trusted documents in `labels` as the reference."""
    return quality.filter_by_quality(
        docs, quality.get_trusted_ids(read(spark, sf_dir, "labels"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and short, repetitive or boilerplate-heavy documents."""
    return line_rules.clean_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return jaccard.deduplicate(docs, SimilarityConfig(shingle_words=5, percent=80))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a redaction marker, keeping all documents."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each chunk a position in a training sequence."""
    return packing.pack_documents(docs, resolve_vocabulary_path(TOKENIZER_FILE))


PIPELINE_STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", remove_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table in `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for stage_name, stage_fn in PIPELINE_STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the training sequences")
    args = parser.parse_args()
    chunks = run(build_session("corpus-pipeline"), args.data_dir)
    packing.build_sequences(chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
