"""End-to-end tests that the pipeline output reflects the result of every stage."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barsignals.llm.jobs import WORD_TOKENIZER
from barsignals.llm.vocabularies import read_vocabulary
from tests.llm.conftest import LOW_PARALLELISM_OPTIONS
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows, generate_text
from tests.support import (
    make_arrow_table,
    new_session,
    run_concurrently,
    collect_tuples,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, key string, row string, n_chars bigint"
CLEAN_DOCS = [(n, generate_text(n, 100)) for n in range(20)]
JUNK_DOCS = [(n, "$$$ ".join(generate_text(n, 50).split())) for n in range(20, 26)]
BENCHMARK_ITEM = generate_text(99, 30)
# The last document becomes a near duplicate only after its footer is removed.
CONTAMINATED_AND_DUPLICATE_DOCS = [
    (30, f"{generate_text(30, 50)} {BENCHMARK_ITEM}"),
    (31, generate_text(0, 100)),
    (None, generate_text(1, 100)),
    (32, generate_text(2, 99)),
]
# The middle line repeats in all three documents, so line deduplication removes it before decontamination runs.
SHARED_PASSAGE = "\n".join(generate_text(n, 18) for n in (95, 96, 97))
DOCS_WITH_SHARED_PASSAGE = [
    (n, f"{generate_text(n, 45)} {SHARED_PASSAGE} {generate_text(n + 10, 45)}")
    for n in (40, 41, 42)
]


def write_corpus(corpus_dir: Path, docs: list, labels: list, items: list) -> str:
    tables = {
        "documents": make_arrow_table(
            DOCUMENTS_SCHEMA, [(n, text, None, "row", None) for n, text in docs]
        ),
        "labels": make_arrow_table("doc_id bigint, quality int", labels),
        "benchmark": make_arrow_table("item_id bigint, text string", items),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    docs = [
        (n, f"{text}\n{generate_text(98, 60)}" if n in (10, 11, 32) else text)
        for n, text in CLEAN_DOCS + JUNK_DOCS + CONTAMINATED_AND_DUPLICATE_DOCS
    ]
    labels = [(n, 1) for n, _ in CLEAN_DOCS[:15] + EDGE_CASE_ROWS] + [
        (n, 0) for n, _ in JUNK_DOCS[:4]
    ]
    corpora = {
        "odd": (docs + EDGE_CASE_ROWS, labels, [(0, BENCHMARK_ITEM)]),
        "empty": ([], [], []),
    }
    corpora["quoting"] = (
        CLEAN_DOCS + JUNK_DOCS + DOCS_WITH_SHARED_PASSAGE,
        labels,
        [(0, SHARED_PASSAGE)],
    )
    corpus_dirs = {
        name: write_corpus(tmp_path_factory.mktemp(name), *tables)
        for name, tables in corpora.items()
    }

    def run_pipeline(corpus: str, keep_stages: bool) -> list[tuple]:
        output_dir = f"{corpus_dirs[corpus]}/stages" if keep_stages else None
        result_df = corpus_pipeline.run(
            new_session(spark, LOW_PARALLELISM_OPTIONS), corpus_dirs[corpus], output_dir
        )
        return collect_tuples(result_df.select("doc_id", "token_ids"))

    yield from run_concurrently(request, run_pipeline)


@pytest.mark.parametrize(("corpus", "keep_stages"), [("odd", False)])
def test_outputs_tokens_once_per_clean_document(runs, corpus, keep_stages):
    tokenizer = read_vocabulary(WORD_TOKENIZER).tokenizer
    expected = [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in {*CLEAN_DOCS, *EDGE_CASE_ROWS}
    ]
    assert sort_rows(runs[corpus, keep_stages].result()) == sort_rows(expected)


@pytest.mark.parametrize(("corpus", "keep_stages"), [("quoting", False)])
def test_detects_benchmark_item_after_line_dedup_removes_middle_line(
    runs, corpus, keep_stages
):
    assert sorted(n for n, _ in runs[corpus, keep_stages].result()) == [
        n for n, _ in CLEAN_DOCS
    ]


@pytest.mark.parametrize(("corpus", "keep_stages"), [("empty", False), ("empty", True)])
def test_empty_input_returns_no_rows(runs, corpus, keep_stages):
    assert runs[corpus, keep_stages].result() == []


def test_drops_document_containing_entire_benchmark_without_exhausting_memory(
    session, tmp_path
):
    items = [(n, generate_text(200 + n, 20 + n)) for n in range(60)]
    pq.write_table(
        make_arrow_table("item_id bigint, text string", items),
        tmp_path / "benchmark.parquet",
    )
    docs_df = make_documents(
        session, [(99, " ".join(text for _, text in items)), *CLEAN_DOCS]
    )
    decontaminated_df = corpus_pipeline.decontaminate(session, docs_df, str(tmp_path))
    assert (
        sorted(collect_tuples(decontaminated_df.select("doc_id", "text"))) == CLEAN_DOCS
    )
