"""Test the corpus queries and pipeline on realistic sample tables."""

import hashlib
import html
import os
import re
import zlib
from collections import defaultdict
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from evenkeel.llm import queries
from evenkeel.llm.documents import uniform
from evenkeel.operators.rows import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, random_text, table
from tests.support import assert_rows_equal, group_rows, collect_rows, read_table_rows


def sql_rows(query_name, documents_path, data_dir):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{documents_path}'")
        connection.sql(f"CREATE VIEW benchmark AS FROM '{data_dir}/benchmark.parquet'")
        return (
            connection.sql(queries.cross_check_sql(query_name))
            .to_arrow_table()
            .to_pylist()
        )


def reference_tokens(texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    encoded = {
        doc_id: [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            0,
        ]
        for doc_id in sorted(texts)
    }
    return [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(np.array(ids, "<u4")),
        }
        for (doc_id, ids), start in zip(
            encoded.items(), accumulate(map(len, encoded.values()), initial=0)
        )
    ]


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(sample_dir, "documents")
    }


@pytest.mark.parametrize(
    "name", ["exact_copies", "near_copies", "benchmark_overlap", "repeated_lines"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_rows_equal(
        getattr(queries, name)(spark, sample_dir),
        sql_rows(name, f"{sample_dir}/documents.parquet", sample_dir),
    )


def test_token_shards(spark, sample_dir, texts):
    assert_rows_equal(queries.token_shards(spark, sample_dir), reference_tokens(texts))


@pytest.mark.parametrize(
    ("query", "label", "fold", "n_folds", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 2, 4, 0.3),
        (queries.quality_scores, "quality", 1, 3, 0.5),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, texts, tmp_path, query, label, fold, n_folds, threshold
):
    scored = collect_rows(query(spark, sample_dir))
    held_out = {row["doc_id"]: row["predicted"] for row in scored if row["held_out"]}
    assert held_out.keys() == {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % n_folds == fold
    }
    assert all(row["predicted"] == (row["score"] >= threshold) for row in scored)
    labels = {
        row["doc_id"]: row[label] for row in read_table_rows(sample_dir, "labels")
    }
    for target in 0, 1:
        assert (
            np.mean(
                [
                    predicted == target
                    for doc_id, predicted in held_out.items()
                    if labels.get(doc_id) == target
                ]
            )
            >= 0.9
        )

    flipped = [
        (doc_id, 1 - target if doc_id in held_out else target)
        for doc_id, target in labels.items()
    ]
    create_local_df(spark, flipped, f"doc_id long, {label} int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_rows_equal(query(spark, str(tmp_path)), scored)


def test_balanced_shards(spark, sample_dir, texts):
    assignments = collect_rows(queries.balanced_shards(spark, sample_dir))
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in assignments} == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    sizes = [row["size"] for row in assignments]
    shards = group_rows(assignments, "shard")
    assert sorted(shards) == list(range(24))
    for rows in shards.values():
        assert abs(sum(row["size"] for row in rows) - sum(sizes) / 24) <= max(sizes)
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))


def test_secret_spans(spark, sample_dir, texts):
    patterns = {
        "assign": (
            r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    actual = collect_rows(queries.secret_spans(spark, sample_dir))
    assert sorted(row["doc_id"] for row in actual) == sorted(texts)
    assert any(row["spans"] for row in actual)
    for row in actual:
        spans = [
            (match.start(1), f"{kind}:{match.start(1)}:{match.end(1)}")
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, texts[row["doc_id"]], re.ASCII)
            if len(match[1]) >= min_length
        ]
        expected_spans = [span for _, span in sorted(spans, key=lambda span: span[0])]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row["spans"].split(","))
        assert [row[f"n_{kind}"] for kind in patterns] == [
            sum(kind in span for span in expected_spans) for kind in patterns
        ]


def test_benchmark_overlap_matches_brute_force_ngram_search(spark, sample_dir, texts):
    def split_words(text):
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    items_by_ngram = defaultdict(set)
    for item in read_table_rows(sample_dir, "benchmark"):
        words = split_words(item["text"])
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram[words[start : start + 10]].add(str(item["item_id"]))
    lengths = set(map(len, items_by_ngram))
    expected = []
    for doc_id, words in zip(texts, map(split_words, texts.values())):
        windows = (
            range(start, start + length)
            for length in lengths
            for start in range(len(words) - length + 1)
        )
        hits = [
            window
            for window in windows
            if words[window.start : window.stop] in items_by_ngram
        ]
        items = sorted(
            {
                item
                for hit in hits
                for item in items_by_ngram[words[hit.start : hit.stop]]
            }
        )
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(set().union(*hits)),
                len(items),
                digest,
                bool(hits),
            )
        )
    assert sorted(
        map(tuple, queries.benchmark_overlap(spark, sample_dir).collect())
    ) == sorted(expected)


def test_domain_mixture(spark, sample_dir):
    mixture = collect_rows(queries.domain_mixture(spark, sample_dir))
    languages = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    assert (
        np.mean(
            [
                row["domain"] in (languages[row["doc_id"]], queries.LOW_QUALITY)
                for row in mixture
            ]
        )
        > 0.97
    )
    budget = queries.MIXTURE_BUDGET * sum(row["n_tokens"] for row in mixture)
    for domain, rows in group_rows(mixture, "domain").items():
        share = sum(row["rate"] * row["n_tokens"] for row in rows) / budget
        assert share == pytest.approx(queries.DOMAIN_WEIGHTS[domain], abs=0.01)
        assert rows[0]["target_tokens"] == pytest.approx(
            budget * queries.DOMAIN_WEIGHTS[domain]
        )
        assert rows[0]["target_met"] and rows[0]["expected_tokens"] == pytest.approx(
            rows[0]["target_tokens"], rel=0.01
        )


def test_page_articles(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append(
            {
                "page_id": page["page_id"],
                "url": page["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert_rows_equal(queries.page_articles(spark, sample_dir), expected)


def stage_output_path(output_dir, stage_name):
    (marker,) = output_dir.glob(f"v*-{stage_name}/_FINISHED")
    return str(marker.parent / "rows")


def test_pipeline_applies_every_stage_when_resumed_after_failure(
    spark, sample_dir, texts, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(FileNotFoundError):
        patch.setenv("TOKENIZER_DIR", str(tmp_path))
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    result = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert [path.parent.name for path in tmp_path.glob("*/shards")] == [
        "v000006-token_shards"
    ]
    stage_dfs = [
        spark.read.parquet(stage_output_path(tmp_path, name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == queries.read(spark, sample_dir, "documents").dtypes
        for df in stage_dfs
    )
    non_toxic, deduplicated, decontaminated, mixed = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    for toxic, rows in group_rows(
        read_table_rows(sample_dir, "labels"), "toxic"
    ).items():
        assert np.mean([(row["doc_id"] in non_toxic) != toxic for row in rows]) > 0.95
    dedup_rows = sql_rows(
        "near_copies",
        stage_output_path(tmp_path, "toxicity") + "/*.parquet",
        sample_dir,
    )
    assert (
        deduplicated.keys()
        == {row["doc_id"] for row in dedup_rows if row["kept"]}
        < non_toxic.keys()
    )
    overlap_rows = sql_rows(
        "benchmark_overlap",
        stage_output_path(tmp_path, "near_duplicates") + "/*.parquet",
        sample_dir,
    )
    assert (
        decontaminated.keys()
        == {row["doc_id"] for row in overlap_rows if not row["contaminated"]}
        < deduplicated.keys()
    )
    assert mixed.items() < decontaminated.items() <= texts.items()
    assert sum(map(len, mixed.values())) / sum(
        map(len, decontaminated.values())
    ) == pytest.approx(0.6, abs=0.08)
    assert_rows_equal(result, reference_tokens(mixed))


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, is_empty):
    rows = [
        *enumerate(
            [
                random_text(0, 90),
                replace_words(random_text(0, 90), 3),
                "A leaked item.",
                random_text(1, 150_000),
                *EDGE_CASE_TEXTS,
            ]
        )
    ]
    rows += [(None, "no id"), (50, "twice"), (50, "twice")]
    docs_df = table(spark, [] if is_empty else rows).selectExpr(
        "*", "if(doc_id > 3, NULL, 'en') AS lang"
    )
    tables = {
        "documents": docs_df,
        "labels": create_local_df(
            spark,
            [(0, 1, 0), (4, None, None), (5, 1, 0), (None, 0, 1)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": create_local_df(
            spark, [(1, "a leaked item"), (None, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    clean_df, mixed_df = (
        spark.read.parquet(stage_output_path(tmp_path / "out", name))
        for name in ("decontamination", "mixing")
    )
    assert sorted(map(repr, clean_df.collect())) == sorted(
        repr(row) for row in docs_df.collect() if row.doc_id not in (1, 2)
    )
    assert mixed_df.dtypes == docs_df.dtypes
    # All labelled documents are high quality, so every sampling rate equals the budget, with or without a lang column.
    is_sampled = uniform("doc_id", F.lit(0)) >= 1 - queries.MIXTURE_BUDGET
    expected = sorted(map(repr, clean_df.where(is_sampled).drop("lang").collect()))
    for actual_df in mixed_df.drop("lang"), corpus_pipeline.mix_domains(
        spark, clean_df.drop("lang"), str(tmp_path)
    ):
        assert sorted(map(repr, actual_df.collect())) == expected
    assert result.count() == mixed_df.count()
