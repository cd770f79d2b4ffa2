"""Named queries that run each operator on a full table with its standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tallymill.functions.columns import make_struct
from tallymill.llm import (
    bpe,
    jaccard,
    language_id,
    line_rules,
    lm_scoring,
    main_text,
    neighbours,
    packing,
    quality,
    secret_scan,
)
from tallymill.llm.shingles import SimilarityConfig
from tallymill.llm.vocabularies import resolve_vocabulary_path
from tallymill.sources.files import repartition_small_scan
from tallymill.sources.tables import get_table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"

_NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, percent=90)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `pages` or `embeddings`."""
    path = get_table_path(data_dir, table_name)
    return repartition_small_scan(spark.read.parquet(path), path)


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document by its perplexity under a model trained on trusted documents."""
    trusted_ids = quality.get_trusted_ids(read(spark, data_dir, "labels"))
    return quality.classify(read(spark, data_dir, "documents"), trusted_ids)


def compute_packing_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    chunks = packing.pack_documents(
        read(spark, data_dir, "documents"), resolve_vocabulary_path(TOKENIZER_FILE)
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoded = bpe.round_trip(
        read(spark, data_dir, "documents"), resolve_vocabulary_path(RANKS_FILE)
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's strong findings (counts by kind and a digest) and all finding spans.

    A strong finding's span covers the full match, so an assignment's span starts at the key name.
    """

    def to_sortable_span(finding: Column) -> Column:
        start = when(finding["strong"], finding["match_start"]).otherwise(
            finding["start"]
        )
        rank = array_position(lit(secret_scan.FINDING_KINDS), finding["kind"])
        return make_struct(
            start=start, rank=rank, kind=finding["kind"], end=finding["end"]
        )

    def format_spans(findings: Column) -> Column:
        ordered = sort_array(transform(findings, to_sortable_span))
        spans = transform(
            ordered, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")

    return secret_scan.scan(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            count_findings(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in secret_scan.STRONG_PATTERNS
        ],
        sha2(format_spans(F.filter("findings", lambda x: x["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = language_id.predict(docs, language_id.train(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def extract_web_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return main_text.extract_page_texts(read(spark, data_dir, "pages"))


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.search(vectors, vectors.where(col("vec_id") % 100 == 0), k=10)


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it is kept after boilerplate removal."""
    return line_rules.evaluate_rules(read(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out 10% of the documents from training."""
    docs = read(spark, data_dir, "documents")
    return lm_scoring.score(
        docs, _in_fold(0, of=10), resolve_vocabulary_path(TOKENIZER_FILE)
    )


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 90%."""
    return jaccard.find_connected_components(
        read(spark, data_dir, "documents"), _NEAR_DUPLICATE_SIMILARITY
    )


def count_similarity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster as in `find_similar_documents` and count each document's direct near-duplicates."""
    return jaccard.find_connected_components(
        read(spark, data_dir, "documents"), _NEAR_DUPLICATE_SIMILARITY, count_links=True
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of `doc_id`, reproducible in other tools. Nulls never match."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
