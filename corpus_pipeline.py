"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every stage except the
last returns the retained documents with the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from playframe.llm.corpus import read_corpus_table
from playframe.llm.decontamination import drop_contaminated
from playframe.llm.jaccard import drop_near_duplicates
from playframe.llm.quality import drop_low_quality, fit_quality
from playframe.llm.queries import MIN_QUALITY, build_packing_plan, training_labels
from playframe.llm.secrets import redact_secrets
from playframe.sources.scratch import ScratchTables, materialize, eager_shuffle_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if none are labelled."""
    return drop_low_quality(
        docs, fit_quality(docs, training_labels(spark, sf_dir)), MIN_QUALITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except for example values that appear in many sources."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with eager_shuffle_cleanup(spark), ScratchTables("corpus") as scratch:
        previous_outputs = []
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir), "packed-corpus")
