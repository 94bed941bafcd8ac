"""Test corpus queries on the stored tables against reference SQL, Python references or held-out labels."""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pandas as pd
import pytest

from rowprose.llm import queries, queries_sql
from tests.helpers import assert_matches_sql, assert_same_rows, connect
from tests.llm.test_alignment import reference_scores
from tests.llm.test_bpe import build_tiktoken_encoding
from tests.llm.test_exact_search import brute_force_knn
from tests.llm.test_neighbours import exact_neighbours
from tests.llm.test_passages import reference_kept_words
from tests.llm.test_simhash import reference_groups


@pytest.fixture(scope="module")
def docs(larger_data_dir):
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{larger_data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs_pdf.merge(labels_pdf, "left").set_index("doc_id").sort_index()


def join_with_documents(result_df, docs):
    return (
        result_df.toArrow()
        .to_pandas()
        .set_index("doc_id")
        .join(docs, rsuffix="_given")
        .sort_index()
    )


def test_near_duplicate_groups(spark, larger_data_dir, docs):
    expected = [
        (doc_id, f"{value:016x}", group)
        for doc_id, value, group in reference_groups(list(docs.text.items()))
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, larger_data_dir).collect(), expected
    )


def test_quality_verdicts(spark, larger_data_dir, docs):
    verdicts_df = queries.quality_verdicts(spark, larger_data_dir)
    assert_matches_sql(
        verdicts_df.drop("kept", "failed_rules"),
        connect(larger_data_dir),
        queries_sql.QUALITY_COUNTS,
    )
    pass_rates = (
        join_with_documents(verdicts_df, docs)
        .query("not base_failed")
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates.tolist() == pytest.approx([0, 1], abs=0.02)


def test_source_mixture(spark, larger_data_dir, docs):
    selected_pdf = join_with_documents(
        queries.source_mixture(spark, larger_data_dir), docs
    )
    token_shares = (
        selected_pdf.groupby("domain").n_tokens.sum() / selected_pdf.n_tokens.sum()
    )
    assert token_shares.to_dict() == pytest.approx(
        {"web": 0.5, "books": 0.3, "science": 0.2}, abs=0.03
    )
    assert (
        1 <= selected_pdf.n_tokens.sum() / docs.text.str.split().str.len().sum() < 1.15
    )


def test_nearest_neighbours(spark, larger_data_dir):
    vectors = np.stack(
        pd.read_parquet(f"{larger_data_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    )
    expected = exact_neighbours(vectors.astype(float), list(range(0, len(vectors), 50)))
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, larger_data_dir).collect()
    }
    assert len(actual) == len(expected)
    assert len(actual & expected.keys()) >= 0.9 * len(expected)


def test_toxicity_scores(spark, larger_data_dir, docs):
    scored_pdf = join_with_documents(
        queries.toxicity_scores(spark, larger_data_dir), docs
    )
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in docs.index
    ]
    positive_rates = scored_pdf[scored_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.7


def test_token_digests(spark, larger_data_dir, docs):
    def sha256_hex(content):
        return hashlib.sha256(content).hexdigest()

    ids = docs.text.map(
        build_tiktoken_encoding(queries.vocabulary().ranks).encode_ordinary
    )
    expected = [
        (
            n,
            len(ids[n]),
            sha256_hex(np.array(ids[n], "<u4")),
            sha256_hex(docs.text[n].encode()),
        )
        for n in docs.index
    ]
    assert_same_rows(queries.token_digests(spark, larger_data_dir).collect(), expected)


def test_url_verdicts(spark, larger_data_dir):
    matches_df = queries.url_verdicts(spark, larger_data_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(
        matches_df, connect(larger_data_dir), queries_sql.URL_RULE_MATCHES
    )


def test_repeated_passages(spark, data_root):
    texts = (
        pd.read_parquet(data_root / "sf0.001/documents.parquet")
        .sort_values("doc_id")
        .text.tolist()
    )
    actual = sorted(
        queries.repeated_passages(spark, str(data_root / "sf0.001")).collect()
    )
    assert [row.text.encode().split() for row in actual] == reference_kept_words(texts)


def test_cross_entropy_scores(spark, larger_data_dir, docs):
    scores = (
        join_with_documents(queries.cross_entropy_scores(spark, larger_data_dir), docs)
        .groupby("quality")
        .score
    )
    assert scores.quantile(0.75)[1] < scores.quantile(0.25)[0]


def test_predicted_languages(spark, larger_data_dir, docs):
    held_out_pdf = join_with_documents(
        queries.predicted_languages(spark, larger_data_dir), docs
    ).query("held_out")
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.98
    assert held_out_pdf.rejected.mean() < 0.03


def test_highest_inner_products(spark, larger_data_dir):
    vectors_pdf = pd.read_parquet(f"{larger_data_dir}/embeddings.parquet")
    rows = [
        (row.vec_id, [math.floor(64 * float(x)) for x in row.embedding])
        for row in vectors_pdf.itertuples()
    ]
    result_df = queries.highest_inner_products(spark, larger_data_dir)
    assert_same_rows(
        result_df.collect(), brute_force_knn(rows, lambda vec_id: vec_id % 20 == 0, 20)
    )


def test_token_alignments(spark, data_root):
    docs_pdf = pd.read_parquet(data_root / "sf0.001/documents.parquet")
    expected = [
        (
            doc_id,
            *sizes,
            n_best,
            count_sum,
            notation and hashlib.sha256(notation.encode()).hexdigest(),
        )
        for doc_id, (*sizes, notation, n_best, count_sum) in zip(
            docs_pdf.doc_id, reference_scores(docs_pdf.text)[0], strict=True
        )
    ]
    assert_same_rows(
        queries.token_alignments(spark, str(data_root / "sf0.001")).collect(), expected
    )
