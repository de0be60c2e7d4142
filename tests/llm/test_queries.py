"""The ready-made jobs: their leading columns, in order."""

import pytest

from tessera.llm import queries

COLUMNS = {
    queries.pack_documents: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    queries.judge_documents: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.write_token_ids: "doc_id start n_tokens ids_crc32",
    queries.join_similar_documents: "doc_id n_shingles component_id",
    queries.mix_documents: "doc_id size source_size target taken",
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_leading_columns(spark, sf_small, job):
    wanted = COLUMNS[job].split()
    found = job(spark, sf_small)
    assert found.columns[: len(wanted)] == wanted
    assert found.select("doc_id").distinct().count() == 200
