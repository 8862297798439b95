"""Tests for the corpus queries on sample tables and the pipeline on a synthetic corpus."""

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from lendwright import cli
from lendwright.llm import queries, statements
from lendwright.sources.tables import read_table
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df, replace_random_words, generate_text


@pytest.mark.parametrize(
    "query, table, sql",
    [
        (queries.archive_pages, "pages", statements.ARCHIVED_PAGES_SQL),
        (queries.nearest_embeddings, "embeddings", statements.NEAREST_EMBEDDINGS_SQL),
        (
            queries.near_duplicate_components,
            "documents",
            statements.NEAR_DUPLICATE_COMPONENTS_SQL,
        ),
    ],
    ids=["pages", "embeddings", "documents"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, table, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        assert_same_rows(query(spark, medium_dir), connection.sql(sql).to_arrow_table())


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_is_accurate_on_held_out_labels(spark, medium_dir, query, label):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held_out_df = query(spark, medium_dir).filter("held_out").join(labels_df, "doc_id")
    assert held_out_df.agg(expr(f"avg(int(predicted = {label}))")).first()[0] >= 0.95


@pytest.mark.parametrize("query", ["quality_scores", "toxicity_scores"])
def test_cli_scores_unlabeled_corpus(spark, small_dir, tmp_path, query):
    for table, num_rows in (("documents", 3), ("labels", 0)):
        filename = f"{table}.parquet"
        pq.write_table(
            pq.read_table(f"{small_dir}/{filename}")[:num_rows], tmp_path / filename
        )
    assert cli.main([query, str(tmp_path), "--save", f"{tmp_path}/out"], [queries]) == 0
    (score_row,) = (
        read_table(spark, f"{tmp_path}/out").groupBy("score").count().collect()
    )
    assert 0 < score_row.score <= 0.5 and score_row["count"] == 3


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write 60 clean documents, 30 low-quality ones and one or two for each later stage to drop."""
    clean_texts = [generate_text(150 + n, n) for n in range(60)]
    noisy_texts = [
        generate_text(150 + n, -n).upper().replace(" ", "!! ") for n in range(30)
    ]
    edge_cases = [
        f"{generate_text(80, 100)} {generate_text(80, 100)}",
        None,
        "",
        clean_texts[0],
        replace_random_words(clean_texts[1], 1, 1),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *clean_texts,
            *noisy_texts,
            *edge_cases,
            (2, clean_texts[2]),
            (None, generate_text(90, 101)),
        ],
    )
    labels_df = make_df(
        spark, [(n, int(n < 60)) for n in range(90)], "doc_id bigint, quality int"
    )
    output_dir = tmp_path_factory.mktemp("corpus")
    conflicting_columns = {
        name: lit(None).cast("string") for name in ("score", "kept", "start")
    }
    docs_df.withColumns(conflicting_columns).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_each_stage_drops_expected_documents(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs_df, corpus_dir)
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df, ids_by_stage[name] = filtered_df, [
            row.doc_id for row in filtered_df.orderBy("doc_id").collect()
        ]
    clean_ids = [None, *sorted([*range(60), 2])]
    assert [n for n in ids_by_stage["quality_classifier"] if n not in (90, 91, 92)] == [
        *clean_ids,
        93,
        94,
    ]
    assert ids_by_stage["quality_rules"] == [*clean_ids, 93, 94]
    assert ids_by_stage["near_dedup"] == [None, *range(60)]


def test_pipeline_packs_retained_documents(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir).orderBy("doc_id")
    assert [row.doc_id for row in packed_df.collect()] == [None, *range(60)]


def test_each_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(spark, []), corpus_dir).collect() == []
