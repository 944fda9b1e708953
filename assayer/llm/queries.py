"""Queries that run the operators on the stored corpus tables with production settings.

Each query takes a Spark session and the data directory, and returns checksums and counts instead
of the operator's full output.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from assayer.llm import (
    captures,
    decontamination,
    licenses,
    neighbours,
    packing,
    quality,
    simhash,
    substrings,
    tokens,
    toxicity,
    warc,
)
from assayer.sources.storage import new_work_folder
from assayer.sources.tables import table_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

# The tokenizer file, relative to the TOKENIZER_DIR environment variable, and the end-of-document
# token id.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item that it contains."""
    return find_benchmark_leaks(read(spark, data_dir, "documents"), data_dir)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, detected licenses and license coverage."""
    base_names = [template.name for template in licenses.BASE_PHRASES]
    base_matches = F.filter("matches", lambda match: match["template"].isin(base_names))
    scanned = licenses.scan_licenses(read(spark, data_dir, "documents"))
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coverage AS score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the 20% holdout set."""
    docs = read(spark, data_dir, "documents")
    model = quality.fit_quality(docs, _read_training_labels(spark, data_dir))
    return _apply_threshold(quality.score_quality(docs, model), QUALITY_THRESHOLD)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product."""
    vector = neighbours.quantize(col("embedding"), scale=256).alias("vector")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector)
    return neighbours.search_top_k(
        vectors.filter("vec_id % 50 = 0"), neighbours.build_index(vectors), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Training excludes the 20% holdout set."""
    docs = read(spark, data_dir, "documents")
    return _apply_threshold(
        toxicity.tag_toxicity(docs, fit_toxicity_model(spark, data_dir)),
        TOXICITY_THRESHOLD,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents, and checksum the remaining text."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return substrings.remove_duplicate_passages(docs).select(
        "doc_id",
        "n_words",
        expr(
            "aggregate(removed, 0L, (total, span) -> total + span.n_words) AS n_removed"
        ),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing.pack(
        tokenize_into_pieces(read(spark, data_dir, "documents")).drop("ids")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and list the captures with their index positions."""
    archive_dir = new_work_folder(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), archive_dir)
    index = captures.build_capture_index(
        warc.read_archives(spark, archive_dir, with_payload=False)
    )
    return captures.add_capture_history(index).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "timestamp", "position", "capture_no", "n_captures"),
    )


def find_benchmark_leaks(docs: DataFrame, data_dir: str) -> DataFrame:
    """Find the items of the stored benchmark that appear in ``docs``."""
    items = decontamination.as_completions(
        read(docs.sparkSession, data_dir, "benchmark")
    )
    return decontamination.find_leaks(docs, items)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the stored documents and their training labels."""
    docs = read(spark, data_dir, "documents")
    return toxicity.fit_from_labels(docs, _read_training_labels(spark, data_dir))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence, each with token ids and their CRC-32."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokens.tokenize(docs, path, packing.CAPACITY, END_ID, by_word=True)
    return pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(~_is_held_out())


def _apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    extra_columns = [name for name in scored.columns if name not in ("doc_id", "score")]
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )
