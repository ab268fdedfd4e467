"""PII detection and redaction, bootstrapped from identifiers with an unambiguous format.

The seeds are format-matched identifiers plus any that the caller supplies. The one or two words
before or after a mention form a *pattern*. Patterns and identifiers form a bipartite graph: a
pattern's confidence derives from its identifiers, and an identifier's from its best pattern
(Riloff and Jones, "Learning dictionaries for information extraction by multi-level bootstrapping",
1999). In each pass, trusted patterns label identifiers that match no known format, which in turn
support new patterns. Once an identifier is discovered, all of its mentions are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.frames import to_struct_type
from millrace.llm import arrays
from millrace.llm.frames import document_key, unwrap_struct
from millrace.llm.identifiers import (
    ACCESS_KEY_PREFIX,
    find_all_spans,
    get_identifier_shape,
)
from millrace.llm.words import ALPHANUMERIC, TextBytes, Words
from millrace.storage import saved

_MENTION_SCHEMA = """
    key struct<doc_id bigint, text_hash bigint>, start bigint, end bigint, kind string,
    identifier string, patterns array<struct<side string, words string, shape string>>
"""
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_CONTEXT_CHARACTERS = 64
_CONTEXT_FILTER_BITS = 2**24


@dataclass(frozen=True)
class PersonalData:
    """PII detected in a set of documents, and the learned ``patterns`` that extend format matching.

    Null and empty texts have no spans, and long texts are never truncated. IDs may be null or
    duplicated: each row gets the spans of its own text. Repeated mentions of an identifier do not
    raise a pattern's confidence. Ties between kinds go to the name that sorts last. Other columns
    pass through regardless of name, and empty input produces empty output.
    """

    documents: DataFrame
    found: DataFrame
    patterns: DataFrame

    @classmethod
    def find(
        cls,
        documents: DataFrame,
        seeds: DataFrame | None = None,
        *,
        passes: int = 3,
        min_support: int = 3,
        min_confidence: float = 0.6,
        min_specificity: float = 0.02,
    ) -> PersonalData:
        """Detect PII in all documents. ``seeds`` may add known (``identifier``, ``kind``) pairs.

        A pattern is trusted if it matches at least ``min_support`` known identifiers of one kind,
        their confidence averaged over all matched identifiers reaches ``min_confidence``, and at
        least ``min_specificity`` of its words' occurrences are next to an identifier of that shape.
        The last condition excludes stop words such as "the".
        """
        if passes < 1:
            raise ValueError("there must be at least one pass")
        schema = to_struct_type(_MENTION_SCHEMA)
        texts = documents.select(document_key().alias("key"), "text")
        extract = partial(_extract_mentions, to_arrow_schema(schema))
        may_contain_pii = F.col("text").rlike("[0-9@=]") | F.col("text").contains(
            ACCESS_KEY_PREFIX
        )
        mentions = saved(texts.where(may_contain_pii).mapInArrow(extract, schema))
        edges, candidate_patterns = _build_pattern_graph(
            mentions, texts.select("text"), min_support, min_specificity
        )

        all_seeds = mentions.select("identifier", "kind")
        if seeds is not None:
            all_seeds = all_seeds.union(seeds.select("identifier", "kind"))
        known = _select_most_trusted(all_seeds.dropna().withColumn("trust", F.lit(1.0)))
        for _ in range(passes):
            patterns = saved(
                edges.join(known, "identifier")
                .groupBy("pattern", "kind")
                .agg(F.expr("count(*) AS support"), F.expr("sum(trust) AS total"))
                .join(candidate_patterns, "pattern")
                .selectExpr(
                    "pattern", "kind", "support", "total / (n_identifiers + 1) AS trust"
                )
                .where(
                    (F.col("support") >= min_support)
                    & (F.col("trust") >= min_confidence)
                )
            )
            inferred = edges.join(patterns, "pattern").select(*known.columns)
            n_known = known.count()
            known = _select_most_trusted(known.union(inferred))
            if known.count() == n_known:
                break

        discovered = (
            mentions.where("kind IS NULL").drop("kind").join(known, "identifier")
        )
        document_spans = (
            mentions.where("kind IS NOT NULL")
            .withColumn("discovered", F.lit(False))
            .unionByName(discovered.drop("trust").withColumn("discovered", F.lit(True)))
            .groupBy("key")
            .agg(
                F.expr(
                    "sort_array(collect_set(struct(start, end, kind, discovered))) AS spans"
                )
            )
        )
        trusted_patterns = patterns.select("pattern.*", "kind", "support", "trust")
        return cls(documents, saved(document_spans), trusted_patterns)

    def with_spans(self) -> DataFrame:
        """Return the documents with ``spans`` (``start``, ``end``, ``kind``, ``discovered``).

        Spans are sorted by start offset. An existing ``spans`` column is replaced.
        """
        return unwrap_struct(self._joined(), "row", spans=F.expr("nvl(spans, array())"))

    def redacted(self) -> DataFrame:
        """Replace each span, or each run of overlapping spans, with a tag such as ``[EMAIL]``."""
        text_to_redact = F.expr("if(spans IS NULL, NULL, row.text)")
        text = F.coalesce(
            F.arrow_udf(_redact, "string")(text_to_redact, "spans"), "row.text"
        )
        return unwrap_struct(
            self._joined().withColumn("text", text), "row", text=F.col("text")
        )

    def _joined(self) -> DataFrame:
        keyed_df = self.documents.select(
            document_key().alias("key"), F.struct("*").alias("row")
        )
        return keyed_df.join(self.found, "key", "left")


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, min_support: int, min_specificity: float
) -> tuple[DataFrame, DataFrame]:
    """Return the pattern-identifier edges and the patterns with enough support and specificity."""
    edges = saved(
        mentions.selectExpr("explode(patterns) AS pattern", "identifier")
        .groupBy("pattern", "identifier")
        .agg(F.expr("count(*) AS n_mentions"))
    )
    frequent = saved(
        edges.groupBy("pattern")
        .agg(
            F.expr("count(*) AS n_identifiers"), F.expr("sum(n_mentions) AS n_mentions")
        )
        .where(F.col("n_identifiers") >= min_support)
        .withColumn("context", F.arrow_udf(_hash_contexts, "bigint")("pattern.words"))
    )
    candidates = frequent.join(
        _count_context_occurrences(texts, frequent.select("context")), "context"
    ).where(F.col("n_mentions") >= min_specificity * F.col("n_occurrences"))
    return edges, saved(candidates.select("pattern", "n_identifiers"))


def _count_context_occurrences(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Count the contexts across all texts, using a fixed-size bit set to prefilter other n-grams."""
    slots = contexts.selectExpr(f"context & {_CONTEXT_FILTER_BITS - 1} AS slot")
    bitmask = F.expr("bit_or(1L << int(slot & 63))")
    bitmasks = slots.groupBy(F.expr("slot >> 6")).agg(bitmask).toArrow()
    bit_set = np.zeros(_CONTEXT_FILTER_BITS // 64, np.int64)
    bit_set[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return (
        texts.mapInArrow(
            partial(_count_contexts_in_batches, bit_set), "context bigint, n bigint"
        )
        .groupBy("context")
        .agg(F.expr("sum(n) AS n_occurrences"))
    )


def _select_most_trusted(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("identifier").agg(
        F.expr("max(struct(trust, kind)) AS best")
    )
    return saved(best.select("identifier", "best.kind", "best.trust"))


def _extract_mentions(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        rows = [
            mention
            for row in batch.to_pylist()
            for mention in _find_mentions_in_text(**row)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _find_mentions_in_text(key: dict, text: str) -> Iterator[dict]:
    for start, end, kind in find_all_spans(text):
        identifier = text[start:end]
        shape = get_identifier_shape(identifier)
        before = _WORD.findall(text, max(0, start - _CONTEXT_CHARACTERS), start)
        after = _WORD.findall(text, end, end + _CONTEXT_CHARACTERS)
        patterns = {
            (side, " ".join(words).encode().lower().decode(), shape)
            for n in (1, 2)
            for side, words in (("before", before[-n:]), ("after", after[:n]))
            if words
        }
        span = dict(key=key, start=start, end=end, kind=kind)
        yield dict(span, identifier=identifier, patterns=sorted(patterns))


def _hash_contexts(contexts: pa.Array) -> pa.Array:
    words = Words(TextBytes.of(contexts), ALPHANUMERIC)
    unigrams, (bigrams, _) = words.hashes[words.bounds[:-1]], words.shingles(2)
    return pa.array(np.where(words.counts == 1, unigrams, bigrams).view(np.int64))


def _count_contexts_in_batches(
    bit_set: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def find_candidates(texts: pa.Array) -> np.ndarray:
        words = Words(TextBytes.of(texts), ALPHANUMERIC)
        contexts = np.concatenate([words.hashes, words.shingles(2)[0]]).view(np.int64)
        slots = contexts & (_CONTEXT_FILTER_BITS - 1)
        return contexts[(bit_set[slots >> 6] >> (slots & 63)) & 1 == 1]

    for texts in (batch["text"] for batch in filter(len, batches)):
        candidates = np.concatenate(
            [find_candidates(texts[chunk]) for chunk in arrays.iter_text_slices(texts)]
        )
        yield pa.record_batch(
            list(np.unique(candidates, return_counts=True)), ["context", "n"]
        )


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact_text(text: str, text_spans: list[dict]) -> str:
        parts, position = [], 0
        for span in text_spans:
            if span["start"] >= position:
                parts += text[position : span["start"]], f"[{span['kind'].upper()}]"
            position = max(position, span["end"])
        return "".join(parts) + text[position:]

    rows = zip(texts, spans, strict=True)
    return pa.array(
        [
            redact_text(text.as_py(), row_spans.as_py()) if text.is_valid else None
            for text, row_spans in rows
        ],
        pa.string(),
    )
