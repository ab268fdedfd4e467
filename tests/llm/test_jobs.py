"""End-to-end tests of the corpus jobs, from CLI arguments to output files."""

from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from millrace.llm.__main__ import main
from tests.llm.support import read_stored_rows
from tests.llm.test_packing import encode_texts, tokenizer_file
from tests.llm.test_pii import plain_spans


@pytest.fixture(scope="module")
def small_corpus(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(small_corpus):
    return dict(read_stored_rows(small_corpus, "documents", "doc_id", "text"))


@pytest.fixture
def run(spark, small_corpus, tmp_path):
    def run_job(job, *tables, **options):
        """Run a job on the named corpus tables and return its output directory."""
        job_args = {name: f"{small_corpus}/{name}.parquet" for name in tables} | options
        argv = [job, "--output", str(tmp_path / job)]
        for name, value in job_args.items():
            argv += [f"--{name.replace('_', '-')}", *map(str, np.atleast_1d(value))]
        main(argv)
        return tmp_path / job

    return run_job


def columns(path, *names):
    table = pq.read_table(path)
    return list(zip(*(table[name].to_pylist() for name in names)))


def test_classifiers_train_on_their_own_label_columns(run, small_corpus):
    labels = read_stored_rows(small_corpus, "labels", "doc_id", "quality", "toxic")

    retained = dict(columns(run("drop-toxic", "documents", "labels"), "doc_id", "text"))
    scores = dict(
        columns(run("score-quality", "documents", "labels"), "doc_id", "score")
    )

    assert fmean(doc_id in retained for doc_id, _, toxic in labels if not toxic) >= 0.95
    assert (
        fmean((scores[doc_id] >= 0.5) == quality for doc_id, quality, _ in labels)
        >= 0.9
    )


def test_deduplication_removes_identical_documents(run, texts):
    deduplicated = dict(columns(run("drop-near-copies", "documents"), "doc_id", "text"))

    assert deduplicated.items() < texts.items()
    assert len(set(deduplicated.values())) == len(deduplicated) > len(texts) / 2


def test_redaction_keeps_all_documents_and_fails_if_output_exists(run, texts):
    redacted = dict(columns(run("redact", "documents"), "doc_id", "text"))

    assert redacted.keys() == texts.keys() and not any(
        map(plain_spans, redacted.values())
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("redact", "documents")


def test_license_scan_lists_notices(run, texts):
    notices = columns(run("scan-licenses", "documents"), "doc_id", "label")

    reserved = {
        doc_id
        for doc_id, text in texts.items()
        if "all rights reserved" in text.lower()
    }
    assert (
        notices
        and {doc_id for doc_id, label in notices if label == "reserved"} == reserved
    )


def test_mix_shifts_distribution_towards_targets(run, small_corpus):
    options = {"labels": f"{small_corpus}/documents.parquet", "label_column": "lang"}
    before = Counter(
        lang for (lang,) in read_stored_rows(small_corpus, "documents", "lang")
    )

    output_dir = run(
        "mix", "documents", targets=["en=1", "de=7", "fr=1", "es=1"], **options
    )

    after = Counter(lang for (lang,) in columns(output_dir, "lang"))
    assert after["de"] > before["de"] and after["en"] < before["en"]
    with pytest.raises(ValueError, match="eng"):
        run("mix", "documents", targets=["eng=1", "de=1"], **options)


def test_written_sequences_contain_all_tokens(run, texts):
    options = {"tokenizer_file": tokenizer_file(), "capacity": 512, "pad_id": 2**31}

    packed = columns(run("pack-sequences", "documents", **options), "ids")

    ids = np.array([np.frombuffer(buffer, "<u4") for (buffer,) in packed])
    expected = Counter(
        token for tokens in encode_texts(texts.values()) for token in [*tokens, 1]
    )
    assert ids.shape[1] == 512 and Counter(ids[ids != 2**31].tolist()) == expected


def test_written_shards_contain_all_documents(run, texts):
    sharded_rows = columns(
        run("shard", "documents", n_shards=3), "doc_id", "text", "shard"
    )

    assert sorted(row[:2] for row in sharded_rows) == sorted(texts.items())
    assert len({row[1:] for row in sharded_rows}) == len(set(texts.values()))
    assert {shard for _, _, shard in sharded_rows} == {0, 1, 2}


def test_every_embedding_is_assigned_a_component(run, small_corpus):
    output_ids = columns(run("link-embeddings", "embeddings"), "vec_id")

    assert sorted(output_ids) == sorted(
        read_stored_rows(small_corpus, "embeddings", "vec_id")
    )


def test_saved_index_finds_nearest_embeddings(run, small_corpus):
    stored_rows = read_stored_rows(small_corpus, "embeddings", "vec_id", "embedding")
    ids, vectors = map(np.array, zip(*stored_rows))
    distances = np.square(vectors).sum(axis=1) - 2 * vectors @ vectors.T
    np.fill_diagonal(distances, np.inf)

    index = run("index-embeddings", "embeddings")
    path = run(
        "search-embeddings",
        index=index,
        queries=f"{small_corpus}/embeddings.parquet",
        k=1,
    )

    nearest = dict(columns(path, "query_id", "vec_id"))
    assert (
        fmean(
            nearest[key] == exact for key, exact in zip(ids, ids[distances.argmin(1)])
        )
        >= 0.9
    )
