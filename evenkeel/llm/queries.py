"""Queries that run the corpus operators with production settings, given a Spark session and a data directory."""

from __future__ import annotations

import os
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.alignment import align_tokens, count_token_pairs, with_link_support
from evenkeel.llm.contamination import find_contamination
from evenkeel.llm.credentials import find_credentials
from evenkeel.llm.documents import text_or_empty
from evenkeel.llm.exact_duplicates import find_exact_duplicates
from evenkeel.llm.kd_shards import assign_kd_shards
from evenkeel.llm.line_index import dedup_lines
from evenkeel.llm.main_text import main_text
from evenkeel.llm.manifest import (
    compute_root_from_proof,
    build_merkle_manifest,
    row_digest,
)
from evenkeel.llm.mixing import (
    Mixture,
    predict_domain_memberships,
    fit_mixture,
    most_likely_domain,
)
from evenkeel.llm.near_duplicates import near_duplicates
from evenkeel.llm.quality import train_quality
from evenkeel.llm.token_shards import TokenShards
from evenkeel.llm.toxicity import ToxicityModel, train_toxicity
from evenkeel.runtime import lookup_join, new_scratch_path, materialize_as_table

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 0
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
N_SHARDS = 24
MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
BENCHMARK_WINDOW_WORDS = 10
# Any shingle length finds verbatim windows. Seven-word shingles rarely match by chance.
BENCHMARK_SHINGLE_WORDS = 7

# The mixture upweights lower-resource languages and limits low-quality text. No document is sampled twice.
LOW_QUALITY = "low_quality"
UNKNOWN_LANGUAGE = "unknown"
DOMAIN_WEIGHTS = {"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.11, LOW_QUALITY: 0.05}
MIXTURE_BUDGET = 0.6


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def cross_check_sql(query_name: str) -> str:
    """Return the brute-force DuckDB reference SQL for a query that has a ``.sql`` file in this package."""
    return (resources.files(__package__) / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _is_toxicity_holdout() -> Column:
    return _in_fold(2, 4)


def _predict_labels(
    docs: DataFrame, is_holdout: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", is_holdout.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on three of the four label folds."""
    return train_toxicity(
        docs, read(docs.sparkSession, data_dir, "labels").where(~_is_toxicity_holdout())
    )


def find_benchmark_passages(docs: DataFrame, data_dir: str) -> DataFrame:
    """Find the passages in each document that match a window of a benchmark item verbatim."""
    benchmark = read(docs.sparkSession, data_dir, "benchmark")
    matches = find_contamination(
        docs, benchmark, BENCHMARK_WINDOW_WORDS, 1.0, BENCHMARK_SHINGLE_WORDS
    )
    return matches.withColumn(
        "passages", F.filter("passages", lambda passage: passage["verbatim"])
    )


def fit_corpus_mixture(docs: DataFrame, data_dir: str) -> Mixture:
    """Fit the training mixture. A labelled document's domain is its ``lang`` if high quality, else ``low_quality``.

    High-quality documents get the domain ``unknown`` if ``lang`` is null or the column is missing.
    """
    language = F.coalesce(
        F.col("lang") if "lang" in docs.columns else F.lit(None),
        F.lit(UNKNOWN_LANGUAGE),
    )
    domain = F.when(F.col("quality") == 1, F.col("lang")).when(
        F.col("quality") == 0, LOW_QUALITY
    )
    labels = read(docs.sparkSession, data_dir, "labels").select("doc_id", "quality")
    labels = labels.join(
        docs.select("doc_id", language.alias("lang")), "doc_id"
    ).withColumn("domain", domain)
    return fit_mixture(
        predict_domain_memberships(docs, labels),
        DOMAIN_WEIGHTS,
        MIXTURE_BUDGET,
        max_rate=1.0,
    )


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def write_and_read_token_shards(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards to a new directory, then read back each document's offset, token count and checksum."""
    tokenizer_file = _resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    shards = TokenShards.write(
        docs,
        output_dir or new_scratch_path(docs.sparkSession, "tokens"),
        tokenizer_file,
        EOS_TOKEN_ID,
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenise all documents into wavelet-matrix shards and return one row per document, read back from the files."""
    return write_and_read_token_shards(read(spark, data_dir, "documents"), output_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Documents flagged ``held_out`` are excluded from training."""
    docs = read(spark, data_dir, "documents")
    return _predict_labels(
        docs,
        _is_toxicity_holdout(),
        train_toxicity_model(docs, data_dir).score(),
        TOXICITY_THRESHOLD,
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as the one to keep."""
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    return find_exact_duplicates(
        read(spark, data_dir, "documents"), keep="largest", carry=[digest]
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into shards of nearly equal byte size by length, line count and bytes per character.

    All three derive from the text, so duplicates share a shard. ``group_split`` flags groups too large for that.
    """
    text = text_or_empty()
    n_bytes = F.octet_length(text)
    n_newlines = n_bytes - F.octet_length(F.replace(text, F.lit("\n")))
    dimensions = [
        F.log1p(n_bytes),
        F.log1p(n_newlines),
        F.try_divide(n_bytes, F.length(text)),
    ]
    docs = read(spark, data_dir, "documents")
    checksum = F.crc32(text).alias("text_crc32")
    assignments = assign_kd_shards(
        docs, dimensions, n_bytes + 8, n_shards=N_SHARDS, group=text, carry=[checksum]
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_metric,
        "shard",
        "slot",
        grown_shard,
        "group_split",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (at least 75% five-word shingle similarity), marking the smallest id as the one to keep."""
    return near_duplicates(read(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind, and list the spans of the secrets and their linked parts."""

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    return find_credentials(read(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("findings", lambda finding: finding["strong"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark passages, and the distinct benchmark items matched."""

    def accumulate_coverage(acc: Column, passage: Column) -> Column:
        end = F.greatest(acc["end"], passage["end"])
        n_hit = acc["n_hit"] + end - F.greatest(acc["end"], passage["start"])
        return F.struct(end.alias("end"), n_hit.alias("n_hit"))

    initial = F.struct(
        F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n_hit")
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("passages.item_id")))
    return find_benchmark_passages(read(spark, data_dir, "documents"), data_dir).select(
        "doc_id",
        "n_words",
        F.aggregate("passages", initial, accumulate_coverage)["n_hit"].alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely domain, that domain's stats, JSON posteriors, sampling rate and copy count."""
    mixture = fit_corpus_mixture(read(spark, data_dir, "documents"), data_dir)
    rates = mixture.rates.withColumns(
        {"domain": most_likely_domain(), "posteriors": F.to_json("posteriors")}
    )
    return lookup_join(rates, mixture.report, ["domain"], ["doc_id"], "left").select(
        "doc_id",
        "n_tokens",
        "domain",
        "posteriors",
        "rate",
        "copies",
        "target_tokens",
        "expected_tokens",
        "target_met",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = read(spark, data_dir, "pages").select(
        "page_id", "url", main_text().alias("text")
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. Documents flagged ``held_out`` are excluded from training."""
    docs = read(spark, data_dir, "documents")
    is_holdout = _in_fold(1, 3)
    model = train_quality(docs, read(spark, data_dir, "labels").where(~is_holdout))
    return _predict_labels(docs, is_holdout, model.score(), QUALITY_THRESHOLD)


def build_and_verify_manifest(
    docs: DataFrame, claimed_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Build a Merkle manifest of the documents with one subtree per language, and verify each row's proof.

    ``claimed_columns`` maps an original column to one holding the corresponding values from a copy of the dataset.
    The manifest is built from the original columns, and the proofs are verified against the claimed ones.
    """
    claimed_digest = row_digest(
        *((claimed_columns or {}).get(name, name) for name in MANIFEST_COLUMNS)
    ).alias("claimed")
    manifest = build_merkle_manifest(
        docs, row_digest(*MANIFEST_COLUMNS), group="lang", carry=[claimed_digest]
    )
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["before"], step["after"])), ""
    )
    digests = [
        F.sha2(siblings, 256).alias("proof_sha256"),
        compute_root_from_proof("claimed").alias("folded_root"),
    ]
    with_roots = manifest.select("doc_id", "leaf", "subroot", "root", *digests)
    return with_roots.withColumn("verified", F.col("folded_root") == F.col("root"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that also appear in a document with a smaller id, and return a digest of each remaining text."""
    return dedup_lines(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers, and measure the corpus frequency of its alignment links."""
    tokenizer_paths = (
        _resolve_tokenizer_path(name, tokenizer_dir)
        for name in (TOKENIZER_FILE, PIECE_MODEL_FILE)
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(read(spark, data_dir, "documents"), *tokenizer_paths)
    aligned = materialize_as_table(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return with_link_support(aligned, count_token_pairs(aligned)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
