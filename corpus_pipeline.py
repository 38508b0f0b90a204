"""Build training batches from raw documents: filter, deduplicate, mask PII, mix sources and pack sequences.

Each stage takes a Spark session, the previous stage's output and the input directory. All stages except the last
preserve their input columns, so extra columns pass through and empty input produces empty output.

    python corpus_pipeline.py --input /data/corpus --output /data/batches
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.mixing import MixConfig, cycling_weights, mix
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.packing import pack_sequences
from holdfast.llm.pii import fit_span_model, mask_personal_data
from holdfast.llm.quality import drop_low_quality, fit_line_model
from holdfast.llm.queries import SOURCE_WEIGHTS, read_corpus
from holdfast.llm.tokens import Tokenizer, token_sequences
from holdfast.session import (
    build_session,
    materialize_and_clean_up,
    release,
    scratch_scope,
)
from holdfast.sources.tables import Outputs


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and boilerplate texts, using a line model fit on the labels in `sf_dir`.

    Each text is evaluated independently and without truncation, so duplicates are all kept or all dropped,
    regardless of their IDs.
    """
    return drop_low_quality(
        docs,
        fit_line_model(
            read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
        ),
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group.

    Null IDs sort last, and a row hash breaks ties. Null, empty and blank texts form one group. Texts are compared
    without truncation.
    """
    return drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders in texts of any length, and recompute `n_chars`.

    All rows are preserved, including duplicates and rows that share an ID. Null and empty texts are unchanged.
    """
    return mask_personal_data(docs, fit_span_model(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents zero to three times each so that every source, including null, meets its target weight.

    Null and empty texts count as zero words. Duplicate rows are treated as separate documents, and a hash breaks
    ties between documents of equal size.
    """
    return mix(docs, MixConfig(cycling_weights(*SOURCE_WEIGHTS)))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into sequences and assign each sequence to a batch. Long texts span multiple sequences.

    A null or empty text becomes a single end-of-text token. Sequences within a bucket are ordered by hash, which
    spreads duplicate rows, such as those from upsampling, across batches.
    """
    return pack_sequences(token_sequences(docs, Tokenizer()))


STAGES = [
    ("quality_rules", keep_content),
    ("near_duplicates", keep_one_copy),
    ("personal_data", mask_people),
    ("source_mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, stages_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    A stage's input and intermediate data are released once its output is written. If `stages_dir` is set, outputs are
    persisted there as tables and a restarted run skips completed stages. Do not share `stages_dir` between inputs.
    """
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        if stages_dir is None:
            stage_input = docs
            docs = materialize_and_clean_up(stage, spark, docs, sf_dir)
            release(stage_input)
            continue
        stage_table = Outputs(spark, stages_dir).table(name)
        if not stage_table.exists():
            with scratch_scope():
                stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the token sequences and their batch assignments as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder of documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    parser.add_argument(
        "--stages",
        help="a folder that keeps the result of each stage, to resume from after a stop",
    )
    options = parser.parse_args(arguments)
    run(build_session(), options.input, options.stages).write.parquet(options.output)


if __name__ == "__main__":
    main()
