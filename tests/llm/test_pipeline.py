import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farebox.frames import create_small_dataframe
from farebox.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpora import (
    make_near_duplicate,
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)

BENCHMARK_ITEM = generate_text(random.Random(1), 30)


@pytest.fixture
def data_folder(spark, tmp_path):
    benchmark_df = create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, data_folder):
    rng = random.Random(2)
    clean_texts = [generate_text(rng, 200) for _ in range(10)]
    # The email address is synthetic.
    pii_text = f"{generate_text(rng, 30)} kim@example.org {generate_text(rng, 30)}"
    rejected_texts = [
        None,
        "12 34",
        clean_texts[0],
        make_near_duplicate(rng, clean_texts[1], 2),
        f"{generate_text(rng, 90)} {BENCHMARK_ITEM}",
    ]
    rows = [
        (doc_id, text, "xx", "host")
        for doc_id, text in enumerate([*clean_texts, pii_text, *rejected_texts])
    ]
    make_documents_df(spark, [*rows, rows[2]]).write.parquet(
        f"{data_folder}/documents.parquet"
    )

    result_df = corpus_pipeline.run(spark, data_folder).orderBy("doc_id")

    assert result_df.columns == [*DOCUMENT_COLUMNS, "token_ids", "decoded", "n_tokens"]
    actual = result_df.collect()
    expected = [*clean_texts, pii_text.replace("kim@example.org", "[EMAIL]")]
    assert [(row.doc_id, row.text) for row in actual] == list(enumerate(expected))
    for row in actual:
        assert row.n_chars == len(row.text) and row.n_tokens == len(row.token_ids)
        assert row.decoded.replace("</w>", "").replace(
            " ", ""
        ) == row.text.lower().replace(" ", "")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, data_folder, name, stage
):
    rows = [(*row, "xx") for row in with_edge_case_rows(["a b", "c d", "e f", "g h"])]
    extra_columns = {
        column: F.lit("mine")
        for column in ("score", "spans", "node", "doc_key", "draw")
    }
    docs_df = make_documents_df(spark, rows).withColumns(extra_columns)
    result_df = stage(spark, docs_df, data_folder)
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    retained_rows = sort_rows(
        result_df.select("doc_id", "text", "lang", *extra_columns).collect()
    )
    assert retained_rows and set(retained_rows) <= {
        (*row, *["mine"] * len(extra_columns)) for row in rows
    }
    assert stage(spark, make_documents_df(spark, []), data_folder).count() == 0


def test_invalid_utf8_passes_through_all_stages(spark, data_folder):
    # The trailing byte is intentionally invalid UTF-8.
    text = F.lit("gö on".encode() + b"\xc3").cast("string")
    docs_df = make_documents_df(spark, [(1, "", "xx")]).withColumn("text", text)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df, data_folder).count() == 1
