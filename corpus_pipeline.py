"""Convert raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage is materialized as Parquet and read back by the next, so losing an executor only requires
recomputing its partitions of a single stage.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from assayer.llm import queries, stages
from assayer.session import get_session
from assayer.sources.sinks import scratch_tables, materialize_table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("repeated_passages", stages.cut_repeated_passages),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the packed segments.

    The result is written to ``output_dir``, or to the shared directory by default. Intermediate
    tables are deleted.
    """
    docs_df = queries.read(spark, data_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs_df = materialize(stage(spark, docs_df, data_dir))
        return materialize_table(
            final_stage(spark, docs_df, data_dir), final_name, output_dir
        )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(get_session("corpus pipeline"), *sys.argv[1:])
