"""Small test corpora. All texts and vectors are synthetic."""

import random
import string

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from millrace.frames import create_local_df
from tests.models import bfs_connected_components

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    row key size place tie number first stop stretch rank piece label score spans statistics
    member class block tile vector scope digest tokens copies rate text_hash start word
""".split()


def make_vocabulary(seed, n_words=2000, alphabet=string.ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)]


def random_text(rng, n_words, vocabulary=tuple(make_vocabulary(0))):
    return " ".join(rng.choices(vocabulary, k=n_words))


LONG_TEXT = random_text(random.Random(1), 120_000)
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, LONG_TEXT),
    (9005, "a row that comes twice"),
    (9005, "a row that comes twice"),
    (9005, "the same id with another text"),
    (None, "a text without an id"),
    (None, None),
    (9006, "Größe 大きさ 🙂  \x00 <|endoftext|>"),
]
EDGE_CASE_EMBEDDINGS = [
    (9001, None, 0),
    (9002, [], 0),
    (9003, [0.0, 0.0], 0),
    (9004, [1.0, None], 0),
    (9005, [1.0, float("nan")], 0),
    (9100, [1.0, float("-inf")], 0),
]


def documents(spark, rows):
    """Create a documents DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))


def embeddings(spark, rows):
    return with_conflicting_columns(create_local_df(spark, rows, EMBEDDING_SCHEMA))


def with_conflicting_columns(df):
    extra_cols = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns({name: F.lit("extra") for name in extra_cols})


def read_stored_rows(corpus, table, *columns):
    records = pq.read_table(
        f"{corpus}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(record.values()) for record in records]


def reference_component_labels(edges):
    """Map each node in ``edges`` to the smallest node in its connected component."""
    return {
        node: min(component)
        for component in bfs_connected_components(edges)
        for node in component
    }


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
