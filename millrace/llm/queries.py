"""Predefined queries that each apply one operator to a whole corpus with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.corpus import read_documents, read_labels, read_table
from millrace.llm.frames import deduplicate_labels
from millrace.llm.identifiers import FORMATTED_KINDS, SECRET
from millrace.llm.jaccard import JaccardJoin
from millrace.llm.license_notices import FAMILY_NAMES
from millrace.llm.licenses import LicenseIndex
from millrace.llm.mixing import DomainClassifier, Mixture
from millrace.llm.neighbours import PermutationIndex
from millrace.llm.packing import pack_pieces, tokenize_into_pieces
from millrace.llm.pii import PersonalData
from millrace.llm.quality import QualityModel, statistics
from millrace.llm.sharding import assign_shards
from millrace.llm.toxicity import ToxicityModel
from millrace.llm.vector_duplicates import near_duplicates
from millrace.storage import saved

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

JUNK = "junk"
DOMAIN_TARGETS = {"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.11, JUNK: 0.05}

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


def shard_manifest(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size. Identical texts share a shard."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_documents(spark, corpus).select(
        "doc_id",
        (F.length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    sharded = assign_shards(
        records,
        N_SHARDS,
        size=F.col("size"),
        group=F.col("digest"),
        order=F.col("doc_id"),
    )
    shard_columns = "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_columns)


def mixing_rates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count in a corpus-sized mix."""
    documents = read_documents(spark, corpus)
    mixture = Mixture.fit(
        documents, train_domain_classifier(spark, documents, corpus), DOMAIN_TARGETS
    )
    top_domain = (
        "array_max(arrays_zip(map_values(posteriors), map_keys(posteriors)))['1']"
    )
    exploded = mixture.draws().selectExpr("*", "explode(sequence(1, n_rows))")
    return exploded.selectExpr(
        "key.doc_id",
        "tokens",
        f"{top_domain} AS domain",
        "to_json(posteriors) AS posteriors",
        "rate",
        "copies",
    )


def personal_data_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the format-matched spans."""
    annotated = PersonalData.find(read_documents(spark, corpus)).with_spans()
    format_matches = F.filter(
        "spans", lambda span: ~span.discovered & span.kind.isin(*FORMATTED_KINDS)
    )
    return annotated.withColumn("base", format_matches).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in FORMATTED_KINDS
        ),
        F.sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    documents = read_documents(spark, corpus)
    held_out = _assign_fold(5) == 0
    model = ToxicityModel.fit(
        documents, read_labels(spark, corpus, "toxic").filter(~held_out)
    )
    return _predict_held_out(documents, held_out, model.score(), threshold=0.5)


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    documents = read_documents(spark, corpus)
    held_out = _assign_fold(4) == 2
    features_df = saved(documents.select("doc_id", statistics().alias("statistics")))
    model = QualityModel.fit(
        features_df, read_labels(spark, corpus, "quality").filter(~held_out)
    )
    return _predict_held_out(features_df, held_out, model.score(), threshold=0.7)


def license_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Report each document's licence labels and the positions of licence family mentions."""
    documents = read_documents(spark, corpus)
    scans = documents.select("doc_id", LicenseIndex(documents).scan().alias("scan"))
    family_matches = (
        f"filter(scan.matches, found -> found.notice < {len(FAMILY_NAMES)}) AS base"
    )
    return scans.selectExpr("doc_id", "scan.*", family_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "nvl(array_max(matches.score), 0) AS score",
    )


def embedding_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Find near-duplicate embeddings and their components per label, at cosine similarity 0.98."""
    return near_duplicates(
        read_table(spark, corpus, "embeddings"), 0.98, scope=F.col("label")
    )


def similar_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity 0.85 on 4-word shingles."""
    return JaccardJoin(
        read_documents(spark, corpus), shingle_words=4, threshold=0.85
    ).components()


def nearest_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the ten nearest neighbours, excluding self, of each embedding with an ID divisible by 100."""
    embeddings = read_table(spark, corpus, "embeddings")
    neighbours = PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def packing_manifest(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of 2,048 tokens."""
    return pack_with_checksums(read_documents(spark, corpus))


def train_domain_classifier(
    spark: SparkSession, documents: DataFrame, corpus: str
) -> DomainClassifier:
    """Train on quality-labelled documents: the domain is the language if good, otherwise ``JUNK``."""
    quality_labels = deduplicate_labels(read_labels(spark, corpus, "quality"))
    domain_labels = (
        documents.select("doc_id", "lang")
        .join(quality_labels, "doc_id")
        .selectExpr("doc_id", f"if(label = 0, '{JUNK}', lang) AS label")
    )
    return DomainClassifier.fit(documents, domain_labels, DOMAIN_TARGETS)


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token IDs with a checksum.

    The tokenizer is loaded from ``tokenizer_dir``, or else the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_TOKENS,
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _predict_held_out(
    df: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = df.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _format_spans(spans: str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` values, ordered by kind and then start."""
    kinds = ", ".join(f"'{kind}'" for kind in (*FORMATTED_KINDS, SECRET))
    by_kind = (
        f"transform(array({kinds}), kind -> filter({spans}, span -> span.kind = kind))"
    )
    format_span = "span -> concat_ws(':', span.kind, span.start, span.end)"
    return F.expr(f"array_join(transform(flatten({by_kind}), {format_span}), ',')")
