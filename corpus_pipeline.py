"""Filter, deduplicate, mix and tokenize a corpus of raw documents.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage is materialized as
Parquet and read back by the next, so losing an executor never recomputes an earlier stage.

Every stage treats null text as empty, processes long texts without truncation and returns empty
output for empty input. Extra columns, regardless of name, pass through all stages but the last.
Deduplication keeps the smallest id in each group and one copy of a repeated row. Rows with a null
id are filtered, mixed and tokenized but not deduplicated. A null source is a separate source.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recgraph import build_session
from recgraph.llm.exact_dedup import drop_exact_duplicates
from recgraph.llm.frames import read_table
from recgraph.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
)
from recgraph.llm.near_dedup import drop_near_duplicates
from recgraph.llm.tokenization import encode_documents, load_model
from recgraph.llm.toxicity import drop_toxic, train_toxicity, read_training_labels
from recgraph.scratch import discard, materialize_step, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical after whitespace normalization."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, 0.8 similarity threshold)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents produce duplicate rows."""
    sizes = compute_document_sizes(docs)
    return apply_mix(docs, plan_mix(sizes, assign_cyclic_weights(sizes)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mixed corpus and verify the token ids by decoding them."""
    return encode_documents(docs, load_model(), verify=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final materialized result.

    Intermediate tables are deleted once consumed, so at most two results are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        discard(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of the documents and their labels")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    with build_session() as spark, scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
