"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
contains the labels. Each output is persisted as Parquet before the next stage reads it, so losing
an executor requires recomputing at most part of one stage.

All stages process full texts of any length and treat every row as a document, even if its id is
null or duplicated. Empty input produces empty output. All stages but the last pass extra columns
through unchanged, including nulls, regardless of column name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.corpus import read_documents, read_labels
from millrace.llm.jaccard import JaccardJoin
from millrace.llm.mixing import Mixture
from millrace.llm.pii import PersonalData
from millrace.llm.queries import (
    DOMAIN_TARGETS,
    train_domain_classifier,
    pack_with_checksums,
)
from millrace.llm.toxicity import ToxicityModel
from millrace.storage import saved

# Fraction of the cleaned tokens to sample into the mixture. Documents are never upsampled.
MIX_BUDGET = 0.65


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled corpus and drop documents scoring 0.5 or higher.

    Null text is scored as an empty string. Identical texts are kept or dropped together.
    """
    model = ToxicityModel.fit(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir, "toxic")
    )
    return model.without_toxic(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of near-duplicates. Documents with no words are always kept.

    The row with the lowest id is kept. Null ids sort last, and a text hash breaks ties.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).survivors()


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped, and null text stays null."""
    redacted_df = PersonalData.find(docs).redacted()
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards the target domain weights, or uniformly if no documents are labelled.

    Texts with no words fall back to the domain priors. Good documents with no language do not
    contribute to training. Duplicate rows are kept or dropped together.
    """
    classifier = train_domain_classifier(spark, docs, sf_dir)
    mixture = Mixture.fit(
        docs, classifier, DOMAIN_TARGETS, budget=MIX_BUDGET, max_rate=1.0
    )
    return mixture.resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences. Null or empty text yields only an end-of-document token."""
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus and return each document chunk's position in the sequences."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
