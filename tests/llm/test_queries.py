"""Integration tests for the built-in queries and the corpus pipeline."""

import hashlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from candlewake.llm.queries import QUERIES
from candlewake.llm.sql import load_sql
from candlewake.session import materialize
from tests.builders import create_df, collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.llm.test_secret_ledger import reference_base_spans


@pytest.fixture(scope="module")
def database(spark, small_tables):
    """Yield a DuckDB connection with the input tables and each query's result registered under the query name."""
    with duckdb.connect() as connection, ThreadPoolExecutor(4) as pool:
        for table in ("documents", "labels", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_tables}/{table}.parquet'"
            )
        for query, result in zip(
            QUERIES,
            pool.map(lambda query: query(spark, small_tables).toArrow(), QUERIES),
        ):
            connection.register(query.__name__, result)
        yield connection


@pytest.mark.parametrize("name", ["exact_dedup", "line_dedup"])
def test_query_matches_reference_sql(database, name):
    assert_same_rows(
        database.table(name).to_arrow_table(),
        database.sql(load_sql(name)).to_arrow_table(),
    )


@pytest.mark.parametrize(
    ("name", "least"), [("quality_rules", 0.95), ("quality_classifier", 0.99)]
)
def test_quality_predictions_match_labels(database, name, least):
    accuracy_sql = (
        f"SELECT avg((kept = quality)::int) FROM {name} JOIN labels USING (doc_id)"
    )
    assert database.sql(accuracy_sql).fetchall()[0][0] > least
    unlabeled_keep_rate_sql = (
        f"SELECT avg(kept::int) FROM {name} ANTI JOIN labels USING (doc_id)"
    )
    assert 0.78 < database.sql(unlabeled_keep_rate_sql).fetchall()[0][0] < 0.92


def test_toxicity_per_class_accuracy_on_holdout_set(database):
    accuracy_sql = "SELECT avg((predicted = toxic)::int) FROM toxicity NATURAL JOIN labels WHERE held_out GROUP BY toxic"
    assert min(database.sql(accuracy_sql).fetchall())[0] > 0.8


def test_exact_duplicates_share_a_near_duplicate_cluster(database):
    split_groups_sql = """SELECT keep_id FROM near_dedup JOIN exact_dedup USING (doc_id)
        GROUP BY keep_id HAVING count(DISTINCT class_id) > 1"""
    assert database.sql(split_groups_sql).fetchall() == []
    assert database.sql(
        "SELECT bool_and(kept = (doc_id = class_id)) FROM near_dedup"
    ).fetchall() == [(True,)]


def test_secret_digests_match_reference_base_spans(database):
    rows = database.sql(
        "SELECT text, n_assign + n_access + n_hex, base_sha256 FROM secret_scan NATURAL JOIN documents"
    )
    for text, count, digest in rows.fetchall():
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in reference_base_spans(text, group=0)
        ]
        assert (count, digest) == (
            len(spans),
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )


def test_source_mixing_meets_targets_within_tolerance(database):
    relative_error_sql = "FROM source_mixing JOIN documents USING (doc_id) SELECT abs(sum(taken) / max(target) - 1) GROUP BY source"
    assert max(database.sql(relative_error_sql).fetchall())[0] < 0.02


def test_packing_is_within_one_sequence_of_lower_bound(database):
    excess_sql = "SELECT count(DISTINCT sequence_id) - ceil(sum(length) / 2048) FROM sequence_packing"
    assert database.sql(excess_sql).fetchall()[0][0] <= 1


def test_extracted_text_matches_article_element(database):
    normalize_expr = (
        "regexp_replace({}, '<[^>]*>|&amp;?|&am|&quot;|[^\\pL\\pN]', '', 'g')".format
    )
    mismatch_condition = f"{normalize_expr('text')} <> {normalize_expr('''regexp_extract(html, '(?s)<article>.*</article>')''')}"
    assert (
        database.sql(
            f"SELECT page_id FROM html_extraction NATURAL JOIN pages WHERE {mismatch_condition}"
        ).fetchall()
        == []
    )


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    clean_rows = [(n, prose(n, 100), "rare" if n < 10 else "web") for n in range(100)]
    # Synthetic, deliberately corrupted texts.
    junk_rows = [
        (100 + n, prose(n, 100).replace(" ", "### "), "web") for n in range(30)
    ]
    duplicates = [
        (200, clean_rows[0][1].replace(" ", "  "), "web"),
        (201, clean_rows[1][1] + " ba", "web"),
    ]
    labels = [(n, int(n < 100)) for n in range(0, 130, 2)]
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    docs, ids_by_stage = (
        documents(spark, clean_rows + junk_rows + duplicates + EDGE_CASE_ROWS),
        [],
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs.where("doc_id BETWEEN 0 AND 999"), "doc_id"
                )
            ]
        )
    assert ids_by_stage[:3] == [
        [*range(100), 200, 201],
        [*range(100), 201],
        [*range(100)],
    ]
    assert (
        ids_by_stage[3][:30] == sorted([*range(10)] * 3)
        and ids_by_stage[4] == ids_by_stage[3]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
