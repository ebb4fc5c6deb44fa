from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from morrowcast.llm.mixing import mix_sources
from morrowcast.llm.queries import MIX_CONFIG
from morrowcast.llm.tables import materialise_shared
from tests.conftest import get_data_dir
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    Doc,
    row_to_doc,
    make_corpus_df,
    replace_words,
    make_edge_case_docs,
    make_random_text,
    load_docs,
)
from tests.llm.test_packing import assert_packed_tightly

# The password is a dummy test value.
LEAKED_SECRET_DOC = Doc(103, f"{make_random_text(103)} password=v9Xw27Rt")
CLEAN_DOCS = [Doc(i, make_random_text(i, 120), f"source{i % 3}") for i in range(30)]
DOCS = [
    *CLEAN_DOCS,
    Doc(100, "buy now " * 40),
    Doc(101, CLEAN_DOCS[0].text),
    Doc(102, replace_words(CLEAN_DOCS[1].text, [60])),
    LEAKED_SECRET_DOC,
]
STAGES_BY_NAME = dict(corpus_pipeline.STAGES)


def test_each_stage_produces_expected_output(spark):
    df = make_corpus_df(spark, DOCS).selectExpr("*", "bigint(length(text)) AS n_chars")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        df = materialise_shared(stage(spark, df, ""))
        stage_outputs.append(df.collect())
    filtered, deduplicated, masked, mixed, packed = stage_outputs
    assert set(map(row_to_doc, filtered)) == {doc for doc in DOCS if doc.doc_id != 100}
    assert set(map(row_to_doc, deduplicated)) == {*CLEAN_DOCS, LEAKED_SECRET_DOC}
    assert set(map(row_to_doc, masked)) == {
        *CLEAN_DOCS,
        Doc(103, f"{make_random_text(103)} password=[SECRET]"),
    }
    assert all(row in masked and row.n_chars == len(row.text) for row in mixed)
    assert 1.4 < len(mixed) / len(masked) < 1.6
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stages_preserve_columns_of_edge_case_and_empty_tables(spark, stage, docs):
    input_df = make_corpus_df(spark, docs)
    result_df = stage(spark, input_df, "")
    rows = result_df.collect()
    assert result_df.dtypes == input_df.dtypes and bool(rows) == bool(docs)
    assert all(
        row_to_doc(row) in docs and row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["odd", "empty"])
def test_packing_includes_all_rows_of_edge_case_and_empty_tables(spark, docs):
    assert_packed_tightly(
        STAGES_BY_NAME["packing"](spark, make_corpus_df(spark, docs), "").collect(),
        docs,
        2048,
    )


def test_pipeline_accepts_minimal_schema_and_leaves_deduplicated_example_token_unmasked(
    spark, folder
):
    # The token is a dummy test value.
    example_docs = [
        Doc(200 + i, f"{make_random_text(200)} token=k3Jd81Lq", f"source{i % 4}")
        for i in range(8)
    ]
    make_corpus_df(spark, [*DOCS, *example_docs]).select(
        "text", "source", "doc_id"
    ).write.parquet(f"{folder}/documents.parquet")
    df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        df = stage_outputs[name] = materialise_shared(stage(spark, df, folder))
    assert (
        stage_outputs["source_mix"].columns == ["text", "source", "doc_id"]
        and not df.isEmpty()
    )
    masked_doc = LEAKED_SECRET_DOC._replace(
        text=f"{make_random_text(103)} password=[SECRET]"
    )
    assert set(map(row_to_doc, stage_outputs["secret_scan"].collect())) == {
        *CLEAN_DOCS,
        example_docs[0],
        masked_doc,
    }


def test_sequences_follow_mix_order_and_contain_no_duplicate_chunks(spark):
    docs = [
        Doc(i, make_random_text(i, 10 + i * 37 % 400), "aabbbccc"[i % 8])
        for i in range(1200)
    ]
    input_df = make_corpus_df(spark, docs).select(*Doc._fields)
    sampled_df = mix_sources(input_df, **MIX_CONFIG).documents()
    chunks = STAGES_BY_NAME["packing"](
        spark, sampled_df.select(*input_df.columns), ""
    ).collect()
    assert_packed_tightly(chunks, list(map(row_to_doc, sampled_df.collect())), 2048)
    assert len({(row.doc_id, row.piece, row.sequence_id) for row in chunks}) == len(
        chunks
    )

    num_sequences = max(row.sequence_id for row in chunks) + 1
    token_counts = np.zeros((4, 3))
    for row in chunks:
        token_counts[
            4 * row.sequence_id // num_sequences, "abc".index(docs[row.doc_id].source)
        ] += row.length
    assert (
        np.abs(
            token_counts / token_counts.sum(axis=1, keepdims=True)
            - token_counts.sum(axis=0) / token_counts.sum()
        ).max()
        < 0.06
    )

    draw_counts = Counter(row.doc_id for row in chunks)
    positions = dict(sampled_df.select("doc_id", "position").collect())
    first_chunks = [
        row for row in chunks if row.offset == 0 and draw_counts[row.doc_id] == 1
    ]
    assert (
        np.corrcoef(
            [(row.sequence_id, positions[row.doc_id]) for row in first_chunks],
            rowvar=False,
        )[0, 1]
        > 0.99
    )


def test_pipeline_returns_no_rows_for_empty_table(spark, folder):
    make_corpus_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, folder).select("doc_id", "sequence_id").collect()
        == []
    )


def test_pipeline_packs_most_stored_documents(spark):
    chunks = corpus_pipeline.run(spark, get_data_dir("sf0.001")).collect()
    docs = load_docs("sf0.001")
    draw_counts = Counter(row.doc_id for row in chunks if row.piece == 0)
    assert set(draw_counts.values()) == {1, 2} and len(docs) / 2 < len(
        draw_counts
    ) < len(docs)
    assert all(
        len(row.ids) == row.length and row.offset + row.length <= 2048 for row in chunks
    )
