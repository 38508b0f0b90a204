"""Queries that run the corpus operators over full input tables with their production parameters.

The input directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) for
a subset of the documents, `pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label).
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.extraction import extract_main_text
from holdfast.llm.mixing import MixConfig, cycling_weights, plan_mix
from holdfast.llm.near_duplicates import group_near_duplicates
from holdfast.llm.packing import pack_sequences
from holdfast.llm.pii import find_personal_data, fit_span_model
from holdfast.llm.quality import fit_line_model, evaluate_quality
from holdfast.llm.repeats import remove_repeats
from holdfast.llm.sharding import SlotMap, assign_shards
from holdfast.llm.tokens import Tokenizer, token_sequences
from holdfast.llm.toxicity import fit_toxicity_model, score_toxicity
from holdfast.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from holdfast.llm.vector_codes import encode_vectors, fit_codebooks
from holdfast.operators.joins import lookup
from holdfast.session import materialize
from holdfast.sources.inputs import table_location
from holdfast.sources.tables import Outputs

URL_RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 40


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(table_location(data_dir, table))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the longest matching rule, falling back to the character models."""
    return classify_urls(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as `kind:start:end`, with counts and a digest of those flagged `certain`."""
    docs = read_corpus(spark, data_dir)
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with supporting evidence. A third of the labels are held out for evaluation."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_corpus(spark, data_dir)
    scored_df = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, read_corpus(spark, data_dir, "labels").where(~is_held_out)
        ),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "terms",
        "neighbours",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 100 bytes or more that occurred earlier, and report removal statistics per document."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        (F.octet_length("remainder") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("remainder", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the total word count across sources by cycling weights 1, 2, 3, with at most 3 copies per document."""
    plan_df = plan_mix(
        read_corpus(spark, data_dir), MixConfig(cycling_weights(*SOURCE_WEIGHTS))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and label each document with its cluster's minimum ID and size."""
    return group_near_duplicates(read_corpus(spark, data_dir)).select(
        "doc_id", "class_id", "class_size"
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document and plan the batches: one row for each sequence of up to 2,048 tokens."""
    return pack_sequences(
        token_sequences(read_corpus(spark, data_dir), Tokenizer()).drop("token_ids")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document passes the length, repetition and content ratio checks."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return evaluate_quality(
        docs, fit_line_model(docs, read_corpus(spark, data_dir, "labels"))
    ).drop("text")


def shard_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, and persist the slot map in the `slot_map` table."""
    slot_map = SlotMap(spark, Outputs(spark, output_dir).path("slot_map"))
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    return assign_shards(
        read_corpus(spark, data_dir).select("doc_id", "text", checksum),
        NUM_SHARDS,
        slot_map,
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text by removing the site template and any boilerplate identified by its markup."""
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    extracted_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "template_chars", "furniture_chars"
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each valid embedding to 16 bytes, and report its error and the total error for its label."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings_df)
    # Wrap the label in a struct to make the join key null-safe.
    encoded_df = encode_vectors(embeddings_df, codebooks).select(
        "vec_id", "code", "error", F.struct("label").alias("group")
    )
    encoded_df = materialize(encoded_df)
    digest = sha256(",".join(map(str, codebooks.entries.ravel())).encode()).hexdigest()
    return lookup(
        encoded_df,
        encoded_df.groupBy("group").agg(F.sum("error").alias("label_error")),
        "group",
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
