"""Tests for the pipeline, using a corpus with one test case per stage, and for the corpus reports."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelkin.llm import queries
from reelkin.llm.tokenizing import get_tokenizer_path
from tests.helpers import started_together, write_parquet_rows
from tests.llm.corpora import documents, replace_random_words, generate_text

BENCHMARK_TEXT = generate_text(900, 40)
# The secret key and the spam are synthetic test data.
SECRET_KEY = "9f86d081884c7d659a2feaa0c55ad015"
CLEAN_DOCS = {n: generate_text(n, 150) for n in range(30)} | {
    30: generate_text(30, 3_000),
    None: generate_text(31, 80),
}
BAD_DOCS = {
    40: "win win win big " * 40,
    41: None,
    42: CLEAN_DOCS[1],
    43: replace_random_words(CLEAN_DOCS[2], 0, 1),
    44: f"{generate_text(44, 100)} {BENCHMARK_TEXT}",
    45: f"token={SECRET_KEY} {generate_text(45, 100)}",
    46: "",
}


def write_corpus_dir(spark, corpus_dir, rows: list[tuple]) -> str:
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    write_parquet_rows(
        corpus_dir / "benchmark.parquet",
        [(9, BENCHMARK_TEXT), (10, BENCHMARK_TEXT)],
        "item_id bigint, text string",
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    corpora = {
        "planted": [*CLEAN_DOCS.items(), *BAD_DOCS.items(), (3, CLEAN_DOCS[3])],
        "empty": [],
    }
    return {
        name: write_corpus_dir(spark, tmp_path_factory.mktemp(name), rows)
        for name, rows in corpora.items()
    }


@pytest.fixture(scope="module")
def runs(spark, folders):
    with started_together(
        lambda name: corpus_pipeline.run(spark, folders[name]), folders
    ) as futures:
        yield futures


def test_pipeline_applies_every_stage_and_preserves_clean_documents(runs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    token_ids_by_doc = {}
    for row in runs["planted"].result().orderBy("piece").collect():
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {45: BAD_DOCS[45].replace(SECRET_KEY, "[SECRET]")}


def test_pipeline_handles_empty_corpus(runs):
    assert runs["empty"].result().isEmpty()


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


SPANS = "assign:0:38,hex:6:38"
