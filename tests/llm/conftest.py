import random

import pytest

from millrace.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_EMBEDDINGS,
    embeddings,
    random_text,
    with_conflicting_columns,
)

_DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
_LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="session")
def corpus(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def larger_corpus(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    rng = random.Random(2)
    docs = [(doc_id, random_text(rng, 30), "en", "web", 0) for doc_id in range(12)]
    docs += [(*row, None, None, None) for row in EDGE_CASE_DOCUMENTS]
    labels = [(doc_id, doc_id % 2, 0) for doc_id in range(12)]
    labels += [
        (None, 1, 1),
        (9001, 0, 0),
        (9002, None, None),
        (9005, 0, 0),
        (9005, 1, 1),
    ]
    vectors = [
        (100, [1.0, 2.0], 0),
        (100, [1.0, 2.0], 0),
        (1, [1.0], None),
        (None, [2.0, 4.0], 0),
    ]
    return _write(
        spark,
        tmp_path_factory.mktemp("odd"),
        docs,
        labels,
        vectors + EDGE_CASE_EMBEDDINGS,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("empty"), [], [], [])


def _write(spark, output_dir, docs, labels, vectors):
    tables = {
        "documents": with_conflicting_columns(
            create_local_df(spark, docs, _DOCUMENT_SCHEMA)
        ),
        "labels": with_conflicting_columns(
            create_local_df(spark, labels, _LABEL_SCHEMA)
        ),
        "embeddings": embeddings(spark, vectors),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)
