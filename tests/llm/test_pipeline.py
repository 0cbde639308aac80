"""Tests that each pipeline stage removes only its target documents and the rest are packed."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from snapledger.llm.corpus import select_texts, exclude_documents
from snapledger.operators.prefilter import MAX_BROADCAST_KEYS_CONF
from snapledger.session import override_settings
from snapledger.sources.workspace import checkpoint_to_scratch
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    generate_toxic_text,
    documents,
    edited,
    generate_prose,
    with_clashing_columns,
)
from tests.support import row_multiset, make_df, get_physical_plan

BENCHMARK_ITEM = generate_prose("item", 30)
CLEAN_DOCS = [(n, generate_prose(n, 120)) for n in range(120)]
TOXIC_DOCS = [(n, generate_toxic_text(n)) for n in range(200, 260)]
DUPLICATE_AND_CONTAMINATED_DOCS = [
    (300, CLEAN_DOCS[0][1].upper()),
    (301, edited(CLEAN_DOCS[1][1], 60)),
    (302, f"{generate_prose('a')} {BENCHMARK_ITEM}"),
]
ROWS = [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_AND_CONTAMINATED_DOCS, *EDGE_CASE_ROWS]
REMOVED_IDS_BY_STAGE = {
    "toxicity": [doc_id for doc_id, _ in TOXIC_DOCS],
    "exact_dedup": [0, 901, 905],
    "near_dedup": [301],
    "decontamination": [302],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        *((doc_id, int(doc_id >= 200)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS),
        (904, None),
    ]
    tables = {
        "documents": with_clashing_columns(documents(spark, ROWS)),
        "labels": make_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_expected_rows_and_preserves_schema(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = checkpoint_to_scratch(stage(spark, docs, data_dir))
        assert filtered.dtypes == docs.dtypes and not row_multiset(
            filtered
        ) - row_multiset(docs)
        assert (
            sorted(
                row[0]
                for row in (row_multiset(docs) - row_multiset(filtered)).elements()
            )
            == REMOVED_IDS_BY_STAGE[name]
        )
        docs = filtered


def test_pipeline_packs_documents_that_pass_all_filters(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir).filter("start = 0").select("doc_id")
    removed = row_multiset(
        (doc_id,) for ids in REMOVED_IDS_BY_STAGE.values() for doc_id in ids
    )
    assert row_multiset(packed) == row_multiset(row[:1] for row in ROWS) - removed


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name, stage):
    assert stage(spark, documents(spark, []), data_dir).isEmpty()


def test_exclude_documents_uses_shuffle_join_above_broadcast_limit(spark):
    docs = documents(spark, [(1, "a"), (1, "b"), (None, "c"), (None, None)])
    with override_settings(
        spark,
        {MAX_BROADCAST_KEYS_CONF: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        filtered = exclude_documents(
            docs, select_texts(documents(spark, [(1, "a"), (None, "")]))
        )
        assert "Broadcast" not in get_physical_plan(filtered)
    assert row_multiset(filtered) == row_multiset([(1, "b"), (None, "c")])


@pytest.mark.parametrize("name", ["exact_dedup", "near_dedup", "packing"])
def test_task_retries_do_not_change_results(spark, data_dir, name):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor went away")

    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(spark, CLEAN_DOCS + DUPLICATE_AND_CONTAMINATED_DOCS)
    flaky_docs = docs.coalesce(2).mapInArrow(fail_on_first_attempt, docs.schema)
    assert row_multiset(stage(spark, flaky_docs, data_dir)) == row_multiset(
        stage(spark, docs, data_dir)
    )
