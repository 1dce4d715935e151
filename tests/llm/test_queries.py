"""Test each operator with its production settings on the sample tables."""

import hashlib
import re
import struct
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from tokenizers import Tokenizer

from changeflow.llm import queries, queries_sql
from tests.llm import brute_force
from tests.support.datasets import assert_rows, sample_folder, to_tuples


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def folder():
    return str(sample_folder("sf0.001"))


@pytest.fixture(scope="module")
def texts(folder):
    return to_tuples(
        pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["urls", "contamination"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        assert_rows(query(spark, folder), connection.sql(sql).to_arrow_table())


def test_detects_all_license_notices(spark, folder, texts):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License",
        "MIT": "MIT License",
    }
    expected = [
        (n, ",".join(name for name in notices if notices[name] in text))
        for n, text in texts
    ]
    assert any(licenses for _, licenses in expected)
    assert_rows(
        queries.document_licenses(spark, folder).select("doc_id", "licenses"), expected
    )


def test_packed_piece_checksums_match_token_ids(spark, folder, texts, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    token_ids = {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for n, text in texts
    }
    pieces = queries.packed_pieces(spark, folder).collect()
    for piece in pieces:
        piece_tokens = token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece_tokens)
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert max(piece.sequence_id for piece in pieces) == (total_tokens - 1) // 4096


def test_each_document_is_assigned_to_exactly_one_shard(spark, folder, texts):
    shards = queries.document_shards(spark, folder)
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode())) for n, text in texts
    ]
    assert_rows(shards.select("doc_id", "size", "text_crc32"), expected)
    loads = Counter(row.shard for row in shards.collect())
    assert (
        sorted(loads) == list(range(24))
        and max(loads.values()) - min(loads.values()) <= 1
    )


def test_repeated_passages_match_brute_force(spark, folder, texts):
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, size, spans, deduped in brute_force.remove_repeated_spans(texts, 50)
    ]
    assert_rows(queries.repeated_passages(spark, folder), expected)


def test_pii_detection_matches_brute_force(spark, folder, texts):
    expected = []
    for doc_id, text in texts:
        spans = brute_force.seed_spans(text)
        counts = Counter(kind for kind, *_ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kind_counts = (counts[kind] for kind in ("email", "ip", "card", "phone"))
        expected.append(
            (doc_id, *kind_counts, sha256(serialized_spans), serialized_spans)
        )
    assert_rows(queries.personal_data(spark, folder), expected)


def test_near_duplicate_classes_match_brute_force(spark, folder, texts):
    expected = brute_force.find_similarity_components(texts, 4, "0.85")
    assert_rows(queries.near_duplicate_classes(spark, folder), expected)


def test_token_alignment_matches_reference(spark, folder, texts, plain_aligner):
    scored = plain_aligner.score(texts)
    expected = [
        (*fields, best, total, sha256(groups))
        for *fields, groups, best, total in scored
    ]
    assert_rows(queries.token_alignment(spark, folder), expected)


def test_embedding_search_recall(spark):
    folder = sample_folder("sf0.1")
    table = pq.read_table(folder / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = {
        (query_id, vec_id)
        for query_id, vector in zip(ids[ids % 20 == 0], vectors[ids % 20 == 0])
        for vec_id in ids[ids != query_id][
            np.argsort(-vectors[ids != query_id] @ vector)[:20]
        ]
    }
    actual = to_tuples(
        queries.embedding_neighbours(spark, str(folder)).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    folder = sample_folder("sf0.01")
    scores = queries.quality_scores(spark, str(folder))
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % 5 == 0) for r in scores.collect()
    )
    labels = spark.read.parquet(f"{folder}/labels.parquet").join(scores, "doc_id")
    assert (
        labels.where("held_out").selectExpr("avg(int(predicted = quality))").first()[0]
        >= 0.95
    )

    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    flipped_labels = labels.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows(queries.quality_scores(spark, str(tmp_path)), scores)


@pytest.mark.parametrize(
    "query",
    [
        queries.document_licenses,
        queries.url_verdicts,
        queries.document_shards,
        queries.benchmark_contamination,
    ],
)
def test_plans_avoid_python_execution_and_nested_loop_joins(
    spark, folder, monkeypatch, query
):
    dfs, original_write = [], DataFrame.write

    def spy_write(df):
        dfs.append(df)
        return original_write.fget(df)

    monkeypatch.setattr(DataFrame, "write", property(spy_write))
    dfs.append(query(spark, folder))
    plans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans)
