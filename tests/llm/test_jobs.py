"""Integration tests for the corpus jobs on the sample tables."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from barsignals.llm import jobs
from barsignals.llm.vocabularies import read_vocabulary
from tests.llm.conftest import LOW_PARALLELISM_OPTIONS
from tests.support import new_session, run_concurrently


@pytest.fixture(scope="module")
def results(request, spark, small_corpus):
    def run_job(job: str) -> list:
        return sorted(
            getattr(jobs, job)(
                new_session(spark, LOW_PARALLELISM_OPTIONS), small_corpus
            ).collect()
        )

    yield from run_concurrently(request, run_job)


@pytest.fixture
def rows(results, job) -> list:
    return results[(job,)].result()


@pytest.fixture(scope="module")
def table(small_corpus):
    def read_column_by_id(table_name: str, column: str) -> dict:
        arrow_table = pq.read_table(f"{small_corpus}/{table_name}.parquet")
        return dict(
            sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
        )

    return read_column_by_id


def held_out(rows: list, fold: int, of: int) -> list:
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % of == fold)
        for row in rows
    )
    return [row for row in rows if row.held_out]


@pytest.mark.parametrize("job", ["near_duplicate_groups"])
def test_near_duplicate_groups_match_reference_sql(rows, small_corpus):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_corpus}/documents.parquet").create_view("documents")
        assert list(map(tuple, rows)) == sorted(
            conn.sql(jobs.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
        )


@pytest.mark.parametrize("job", ["language_model_scores"])
def test_language_model_outperforms_unigram_baseline_on_held_out_documents(rows):
    assert (
        np.mean([row.score > row.base_score for row in held_out(rows, 2, of=7)]) > 0.85
    )


@pytest.mark.parametrize("job", ["quality_rule_verdicts"])
def test_quality_rules_agree_with_unseen_labels(rows, table):
    labels = table("labels", "quality")
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.95


@pytest.mark.parametrize("job", ["quality_scores"])
def test_quality_classifier_agrees_with_held_out_labels(rows, table):
    labels = table("labels", "quality")
    eval_rows = [row for row in held_out(rows, 1, of=3) if row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.9


@pytest.mark.parametrize("job", ["document_languages"])
def test_language_predictions_agree_with_held_out_labels(rows, table):
    languages = table("documents", "lang")
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in held_out(rows, 0, of=5)]
        )
        > 0.95
    )


@pytest.mark.parametrize("job", ["stored_token_checksums"])
def test_checksums_match_tokenizer_ids(rows, table):
    tokenizer = read_vocabulary(jobs.BYTE_TOKENIZER).tokenizer
    expected = []
    offset = 0
    for doc_id, text in table("documents", "text").items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert list(map(tuple, rows)) == expected


@pytest.mark.parametrize("job", ["word_token_digests"])
def test_digests_match_tokenizer_ids_and_decoded_text(rows, table):
    tokenizer = read_vocabulary(jobs.WORD_TOKENIZER).tokenizer
    expected = []
    for doc_id, text in table("documents", "text").items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(value.encode()).hexdigest()
                    for value in digest_inputs
                ),
            )
        )
    assert list(map(tuple, rows)) == expected


@pytest.mark.parametrize("job", ["benchmark_contamination"])
def test_flags_all_documents_containing_benchmark_items(rows, table):
    items = [" ".join(text.split()) for text in table("benchmark", "text").values()]
    texts = {
        n: " ".join(text.split()) for n, text in table("documents", "text").items()
    }
    exact_match_ids = {
        n for n, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 2 * len(exact_match_ids)
    )


@pytest.mark.parametrize("job", ["template_free_texts"])
def test_template_removal_drops_only_whole_lines_and_retains_most_text(rows, table):
    texts = table("documents", "text")
    assert all(
        set(row.text.splitlines()) <= set(texts[row.doc_id].splitlines())
        for row in rows
    )
    assert 0.9 < sum(len(row.text) for row in rows) / sum(map(len, texts.values())) < 1


@pytest.mark.parametrize("job", ["page_texts"])
def test_page_text_matches_article_element_blocks(rows, table):
    def extract_article(page: str) -> str:
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    assert {row.page_id: row.text for row in rows} == {
        n: extract_article(page) for n, page in table("pages", "html").items()
    }
