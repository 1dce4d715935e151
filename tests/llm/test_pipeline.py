"""Test that each pipeline stage affects only the rows it targets. All texts are synthetic."""

import random
import struct
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from changeflow.llm.queries import TOKENIZER_FILE
from changeflow.llm.tables import store
from tests.llm.corpora import apply_random_edits, make_edge_case_texts, generate_text
from tests.support.datasets import assert_rows, to_tuples
from tests.support.metrics import Run


@pytest.fixture(scope="module")
def corpus(documents, table, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean = {n: generate_text(rng, 120) for n in range(100)}
    low_quality = {
        n: generate_text(rng, 120).replace(" ", "### ") for n in range(100, 140)
    }
    benchmark_text = generate_text(rng, 20)
    message_body = generate_text(rng, 120)
    injected = {
        200: clean[5],
        201: apply_random_edits(rng, clean[6], 1),
        202: f"{generate_text(rng, 60)} {benchmark_text} {generate_text(rng, 60)}",
        203: f"{message_body} ann@example.org",
    }
    labels = [(n, int(n in clean)) for n in [*clean, *low_quality] if n % 2]
    tables = {
        "documents": documents(list((clean | low_quality | injected).items())),
        "labels": table("doc_id bigint, quality int", labels),
        "benchmark": table("item_id bigint, text string", [(1, benchmark_text)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return SimpleNamespace(
        folder=str(data_dir), kept=clean | {203: f"{message_body} [EMAIL]"}
    )


def test_only_clean_and_redacted_text_is_packed(spark, corpus, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    tokens_by_doc = {}
    for segment in corpus_pipeline.run(spark, corpus.folder).orderBy("start").collect():
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            struct.unpack(f"<{segment.length}I", segment.ids)
        )
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in corpus.kept.items()
    }


def test_edge_case_rows_and_extra_columns_pass_through_stages(spark, corpus, documents):
    rows = [*make_edge_case_texts(), (None, "Write to ann@example.org today")]
    docs = input_docs = documents(rows).withColumn("odd `name`.", lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, corpus.folder))
        assert docs.dtypes == input_docs.dtypes

    duplicate_text = rows[8][1]
    expected = [row for row in rows[:-1] if row[1] != duplicate_text]
    expected += [rows[8], (None, "Write to [EMAIL] today")]
    assert_rows(docs.select("doc_id", "text"), expected)
    assert to_tuples(docs.exceptAll(input_docs).select("n_chars")) == [
        (len(expected[-1][1]),)
    ]
    packed = corpus_pipeline.pack_sequences(spark, docs, corpus.folder)
    assert packed.filter("start = 0").count() == len(expected)


def test_redaction_shuffles_only_modified_texts(
    spark, documents, configure, monkeypatch
):
    clean = [(n, f"Nothing private in note {n}") for n in range(500)]
    docs = store(documents([*clean, *[(None, "Write to ann@example.org")] * 2]))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("changeflow.llm.tables.MAX_BROADCAST_BYTES", -1)
    redacted = corpus_pipeline.redact_personal_data(spark, docs, "")
    assert Run(redacted).shuffled_rows < 10
    assert_rows(
        redacted.select("doc_id", "text"), [*clean, *[(None, "Write to [EMAIL]")] * 2]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input(spark, corpus, documents, stage):
    assert store(stage(spark, store(documents([])), corpus.folder)).isEmpty()
