"""Training corpus preparation jobs. Each reads Parquet tables and writes to a new directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.jaccard import JaccardJoin
from millrace.llm.licenses import LicenseIndex
from millrace.llm.mixing import DomainClassifier, Mixture
from millrace.llm.neighbours import PermutationIndex
from millrace.llm.packing import pack_pieces, build_sequences, tokenize_into_pieces
from millrace.llm.pii import PersonalData
from millrace.llm.quality import QualityModel, statistics
from millrace.llm.sharding import assign_shards, write_shards
from millrace.llm.toxicity import ToxicityModel
from millrace.llm.vector_duplicates import near_duplicates
from millrace.storage import saved


def drop_toxic(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    threshold: float = 0.5,
) -> None:
    """Train a model on the ``toxic`` labels and keep documents that score below the threshold."""
    documents_df = spark.read.parquet(documents)
    model = ToxicityModel.fit(documents_df, _read_label_file(spark, labels, "toxic"))
    model.without_toxic(documents_df, threshold).write.parquet(output)


def score_quality(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """Train a model on the ``quality`` labels and write each document's id and score."""
    documents_df = spark.read.parquet(documents)
    stats_df = saved(documents_df.select("doc_id", statistics().alias("statistics")))
    model = QualityModel.fit(stats_df, _read_label_file(spark, labels, "quality"))
    stats_df.select("doc_id", model.score().alias("score")).write.parquet(output)


def scan_licenses(spark: SparkSession, documents: str, output: str) -> None:
    """Write one row for each licence notice found in a document."""
    documents_df = spark.read.parquet(documents)
    scans_df = documents_df.select(
        "doc_id", LicenseIndex(documents_df).scan().alias("scan")
    )
    scans_df.select("doc_id", F.inline("scan.matches")).write.parquet(output)


def drop_near_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Deduplicate documents, keeping one from each group of near duplicates."""
    jaccard_join = JaccardJoin(spark.read.parquet(documents), shingle_words, threshold)
    jaccard_join.survivors().write.parquet(output)


def redact(
    spark: SparkSession, documents: str, output: str, seeds: str | None = None
) -> None:
    """Replace PII with tags. ``seeds`` is a table of known ``identifier`` and ``kind`` pairs."""
    seeds_df = spark.read.parquet(seeds) if seeds else None
    PersonalData.find(spark.read.parquet(documents), seeds_df).redacted().write.parquet(
        output
    )


def mix(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    targets: Sequence[str],
    label_column: str = "domain",
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> None:
    """Resample documents towards target domain weights, given as ``domain=weight``."""
    pairs = (target.rpartition("=") for target in targets)
    weights = {domain: float(weight) for domain, _, weight in pairs}
    documents_df = spark.read.parquet(documents)
    classifier = DomainClassifier.fit(
        documents_df, _read_label_file(spark, labels, label_column), weights
    )
    if missing_domains := sorted(weights.keys() - set(classifier.domains)):
        raise ValueError(
            f"no labelled document belongs to the domains {missing_domains}"
        )
    mixture = Mixture.fit(
        documents_df, classifier, weights, budget=budget, max_rate=max_rate
    )
    mixture.resample(documents_df, seed).write.parquet(output)


def pack_sequences(
    spark: SparkSession,
    documents: str,
    tokenizer_file: str,
    output: str,
    capacity: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
) -> None:
    """Tokenize the documents and write them as padded sequences of ``capacity`` token ids."""
    pieces = tokenize_into_pieces(
        spark.read.parquet(documents), tokenizer_file, capacity, end_id
    )
    build_sequences(pack_pieces(pieces, capacity), capacity, pad_id).write.parquet(
        output
    )


def shard(spark: SparkSession, documents: str, output: str, n_shards: int) -> None:
    """Write the documents as shards balanced by byte size, co-locating identical texts."""
    documents_df = spark.read.parquet(documents)
    text = F.col("text")
    layout = {
        "size": F.octet_length(text),
        "group": F.sha2(text, 256),
        "order": F.col("doc_id"),
    }
    write_shards(assign_shards(documents_df, n_shards, **layout), output)


def link_embeddings(
    spark: SparkSession, embeddings: str, output: str, threshold: float = 0.98
) -> None:
    """Write each embedding's near-duplicate count, its group and whether it is retained."""
    near_duplicates(spark.read.parquet(embeddings), threshold).write.parquet(output)


def index_embeddings(spark: SparkSession, embeddings: str, output: str) -> None:
    """Build and save a reusable nearest-neighbour index of the embeddings."""
    PermutationIndex.build(spark.read.parquet(embeddings)).write(output)


def search_embeddings(
    spark: SparkSession, index: str, queries: str, output: str, k: int = 10
) -> None:
    """Search a saved index and write the ``k`` nearest neighbours of each query."""
    neighbours_df = PermutationIndex.read(spark, index).search(
        spark.read.parquet(queries), k
    )
    neighbours_df.write.parquet(output)


def measure_recall(
    spark: SparkSession, index: str, queries: str, output: str, k: int = 10
) -> None:
    """Write a saved index's recall@k for each query, measured against the exact neighbours."""
    recall_df = PermutationIndex.read(spark, index).recall(
        spark.read.parquet(queries), k
    )
    recall_df.write.parquet(output)


JOBS = {
    "drop-toxic": drop_toxic,
    "score-quality": score_quality,
    "scan-licenses": scan_licenses,
    "drop-near-copies": drop_near_copies,
    "redact": redact,
    "mix": mix,
    "pack-sequences": pack_sequences,
    "shard": shard,
    "link-embeddings": link_embeddings,
    "index-embeddings": index_embeddings,
    "search-embeddings": search_embeddings,
    "measure-recall": measure_recall,
}


def _read_label_file(spark: SparkSession, path: str, label_column: str) -> DataFrame:
    return spark.read.parquet(path).select("doc_id", F.col(label_column).alias("label"))
