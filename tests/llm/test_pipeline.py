"""End-to-end tests for the five-stage pipeline, and checks of queries against reference SQL."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import duckdb
import pytest

import corpus_pipeline
from ridemix.llm import pieces, queries, queries_sql
from ridemix.llm.staging import stage
from ridemix.sources.tables import table_path
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_table, collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(0)
    text = generate_text(rng, 200)
    padding = generate_text(rng, 30)
    rows = [
        (1, text, "a"),
        (2, f"{text} again", "b"),
        (3, "buy now " * 40, "a"),
        # The password is made up for the test.
        (4, f"{padding} password=opensesame1", "c"),
        *((100 + i, generate_text(rng, 50), "abc"[i % 3]) for i in range(60)),
        *(
            (doc_id, edge_case_text, source and "a")
            for doc_id, edge_case_text, source in make_edge_case_rows()
        ),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for name, stage_fn in corpus_pipeline.STAGES:
        docs_df = stage(stage_fn(spark, docs_df, ""), name)
        stage_outputs.append(docs_df)
    assert [df.dtypes for df in stage_outputs[:-1]] == [input_dtypes] * 4

    filtered, deduplicated, redacted, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_outputs[:-1]
    )
    expected_ids = [None, 1, 2, 4, *range(100, 160), 8999, 8999, 9006]
    assert [doc_id for doc_id, _ in filtered] == expected_ids
    assert Counter(filtered) - Counter(deduplicated) == Counter(
        [filtered[2], filtered[-2]]
    )
    assert set(redacted) - set(deduplicated) == {(4, f"{padding} [SECRET]")}
    assert (
        len(redacted) == len(deduplicated)
        and stage_outputs[2].filter("n_chars != length(text)").isEmpty()
    )
    assert set(mixed) < set(redacted) and mixed.count((4, f"{padding} [SECRET]")) == 3
    assert collect_sorted_rows(pieces.decode(docs_df), "doc_id", "decoded") == mixed
    digests = [(doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in mixed]
    assert collect_sorted_rows(docs_df, "doc_id", "decoded_sha256") == digests


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(table_path(str(tmp_path), "documents"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and result_df.isEmpty()
    )


@pytest.mark.parametrize(
    ("run", "table", "statement"),
    [
        (queries.archived_pages, "pages", queries_sql.ARCHIVED_PAGES),
        (queries.near_duplicate_groups, "documents", queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["archived_pages", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, sample_dir, run, table, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, table)).create_view(table)
        assert_same_table(
            run(spark, sample_dir), connection.sql(statement).to_arrow_table()
        )
