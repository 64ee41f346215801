"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. All
stages except the last preserve the input columns. Models are trained on the stage's own input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bpe, tables
from farebox.llm.decontamination import drop_contaminated
from farebox.llm.jaccard_join import JaccardJoinConfig, drop_near_duplicates
from farebox.llm.language import drop_unidentified, train_language_model
from farebox.llm.pii import bootstrap_detector, redact
from farebox.llm.queries import load_default_vocabulary
from farebox.llm.training import is_held_out
from farebox.session import build_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, or no identified language for half their words."""
    return drop_unidentified(docs, train_language_model(docs.filter(~is_held_out())))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(
        docs, JaccardJoinConfig(shingle_words=5, similarity=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, tables.read_benchmark(spark, data_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    redacted_df = redact(docs, bootstrap_detector(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `token_ids`, `decoded` (the round-tripped text) and `n_tokens`."""
    tokenized_df = bpe.round_trip(docs, load_default_vocabulary())
    return tokenized_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the data directory `sf_dir`.

    Each stage's result is written as Parquet under `spark.checkpoint.dir` and read by the next.
    """
    docs = tables.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = tables.materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
