"""Build token shards from raw documents: filter toxicity, deduplicate, decontaminate, mix domains and tokenise.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables.
All but the last return a subset of ``docs`` with any extra columns preserved. Null text is treated as empty, and
empty input gives empty output. From the second stage on, rows with the same ``doc_id`` are kept or dropped together.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm import queries
from evenkeel.llm.documents import exclude_documents
from evenkeel.llm.mixing import sample_mixture
from evenkeel.llm.near_duplicates import near_duplicates
from evenkeel.runtime import build_session, new_scratch_path
from evenkeel.sources.versions import VersionStore


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that score below the toxicity threshold. If no documents are labelled, keep all rows."""
    return docs.where(
        queries.train_toxicity_model(docs, sf_dir).score() < queries.TOXICITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster. Rows with no words or a null id are kept."""
    return exclude_documents(docs, near_duplicates(docs).where(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with any benchmark item."""
    return exclude_documents(
        docs,
        queries.find_benchmark_passages(docs, sf_dir).where(F.size("passages") > 0),
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target domain weights, or at a uniform rate if there are no labels.

    The domains are junk plus each value of ``lang``. Without that column, all non-junk documents form one domain.
    """
    return sample_mixture(docs, queries.fit_corpus_mixture(docs, sf_dir).rates)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows to token shards (in the shared folder by default) and return the documents read back from them."""
    return queries.write_and_read_token_shards(docs, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_domains),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes its ``rows`` to a versioned folder that the next stage reads.

    The last stage also writes ``shards``. Stages already completed in ``output_dir`` are skipped,
    so use a separate output directory for each corpus.
    """
    docs = queries.read(spark, sf_dir, "documents")
    store = VersionStore(spark, output_dir or new_scratch_path(spark, "corpus"))
    for name, stage in STAGES:
        if store.newest(name) is None:
            with store.writing(name) as version:
                extra_args = [f"{version.path}/shards"] if stage is write_tokens else []
                stage(spark, docs, sf_dir, *extra_args).write.parquet(
                    f"{version.path}/rows"
                )
        docs = spark.read.parquet(f"{store.newest(name).path}/rows")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir",
        help="gets a folder for each stage; a stopped run carries on from there",
    )
    arguments = parser.parse_args()
    result_df = run(
        build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir
    )
    result_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
