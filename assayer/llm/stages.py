"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus data directory. All but
the last preserve the input columns, including any extra ones. Null text is treated as empty, rows
with a null ``doc_id`` are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from assayer.functions.columns import quoted
from assayer.llm import packing, queries, simhash, substrings, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Duplicate rows are kept or dropped together."""
    score = toxicity.toxicity_score(
        col("text"), queries.fit_toxicity_model(spark, data_dir)
    )
    return docs.filter(col("doc_id").isNotNull() & (score < queries.TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: the document with the smallest id.

    All blank texts form one group. Rows are deduplicated by id before grouping, keeping the text
    that sorts first, so a discarded row cannot cause another document to be dropped.
    """
    docs = _deduplicate_by_id(docs.filter("doc_id IS NOT NULL"))
    canonical_ids = (
        simhash.near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    )
    return _select_original_columns(
        docs.join(canonical_ids, "doc_id", "left_semi"), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and update ``n_chars``.

    Rows are kept even if all their words are removed. Null text becomes an empty string.
    """
    overrides = {
        "text": "text",
        "n_chars": "if(size(removed) > 0, length(text), other.n_chars)",
    }
    columns = [
        f"{overrides.get(name, f'other.{quoted(name)}')} AS {quoted(name)}"
        for name in docs.columns
    ]
    return substrings.remove_duplicate_passages(docs).selectExpr(*columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Rows sharing an id are kept or dropped together."""
    contaminated_ids = queries.find_benchmark_leaks(docs, data_dir).select("doc_id")
    return _select_original_columns(
        docs.filter("doc_id IS NOT NULL").join(contaminated_ids, "doc_id", "left_anti"),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning each piece's token ids and training sequence position."""
    packed = packing.pack(queries.tokenize_into_pieces(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first for each id. Skip the text shuffle if ids are unique."""
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    ranked = docs.select(struct("*").alias("row"), row_number.alias("place"))
    return ranked.filter("place = 1").select("row.*")


def _select_original_columns(joined: DataFrame, docs: DataFrame) -> DataFrame:
    return joined.select(*map(quoted, docs.columns))
