"""Corpus preprocessing pipeline: filter by quality, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory,
which also contains the quality labels and the benchmark. Stage outputs are checkpointed to
Parquet, so losing an executor never recomputes more than the current stage.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from wattline.llm.decontamination import drop_contaminated
from wattline.llm.frames import read_table
from wattline.llm.quality import drop_low_quality
from wattline.llm.queries import quality_model, tokenized
from wattline.llm.simhash import drop_near_duplicates
from wattline.session import build_session, new_run_folder
from wattline.sources.folders import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus labels."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE, then decode it as a round-trip check."""
    return tokenized(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to ``<output_dir>/<stage>``.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``. ``resume`` continues
    an interrupted run on the same corpus: completed stages are reused, and partial output from the
    next stage is moved to ``<output_dir>/_unfinished``. Existing output is never overwritten.
    """
    output = Folder(spark, output_dir or new_run_folder(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if resume and not output.exists(f"{name}/_SUCCESS"):
            resume = False
            if output.exists(name):
                output.move(name, f"_unfinished/{name}-{uuid.uuid4().hex}")
        if not resume:
            stage(spark, docs, sf_dir).write.parquet(f"{output.path}/{name}")
        docs = spark.read.parquet(f"{output.path}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the result of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="continue a stopped run in output"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus, args.output, args.resume)
