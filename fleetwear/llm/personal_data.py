"""Detect personal data (PII) by bootstrapping context patterns.

Addresses and numbers in known formats are the seeds. Their surrounding words are patterns, which form a
bipartite graph with every identifier-like string they match anywhere in the corpus. A pattern is trusted if
most of its distinct instances are, and an instance is trusted if a trusted pattern matches it. A few rounds
find identifiers that no regular expression covers, such as the customer numbers after "you can reach".

The texts are scanned once. The graph has one edge per distinct (pattern, instance) pair and stays in Spark.
Skew from very common patterns or instances is handled by map-side aggregation and skew join splitting.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.llm.frames import row_key
from fleetwear.llm.mentions import find_mentions
from fleetwear.llm.text import make_text_udf
from fleetwear.session import checkpoint

DISCOVERED_KIND = "identifier"

_MENTIONS_SCHEMA = "mentions array<struct<kind: string, start: long, end: long, instance: string, patterns: array<string>>>"


@dataclass(frozen=True)
class Findings:
    """``documents`` holds each row's ``doc_id`` and ``spans``; ``patterns`` holds the trusted patterns and scores.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Known kinds come first, in the
    order of :data:`fleetwear.llm.mentions.KINDS`, followed by ``DISCOVERED_KIND``. Each kind is sorted by start.
    """

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    *,
    rounds: int = 3,
    min_confidence: float = 0.7,
    min_support: int = 3,
    decay: float = 0.9,
) -> Findings:
    """Find personal data in each ``text``. ``seeds`` can supply extra known identifiers in an ``instance`` column.

    A pattern's confidence is the sum of its instances' confidences divided by (instance count + 1). It is
    trusted if it reaches ``min_confidence`` and has at least ``min_support`` trusted instances. Seeds have
    confidence 1; other instances get ``decay`` times the probability that at least one of their trusted
    patterns is correct. Every occurrence of a trusted instance is flagged.

    Null and empty texts have no spans, and long texts are scanned in full. Rows with a null id are
    scanned as usual; duplicate rows get the same spans and do not affect pattern scores. Other
    columns are not read. Empty input yields empty results.
    """
    if rounds < 1:
        raise ValueError("It takes at least one round to learn patterns.")
    mentions_col = make_text_udf(_scan, _MENTIONS_SCHEMA)("text").mentions
    scanned_docs = checkpoint(
        docs.select(
            row_key("doc_id", "text").alias("key"), mentions_col.alias("mentions")
        )
    )
    mentions = scanned_docs.select("key", F.inline("mentions"))
    edges = checkpoint(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )
    seed_instances = mentions.filter("kind IS NOT NULL").select("instance")
    if seeds is not None:
        seed_instances = seed_instances.unionByName(seeds.select("instance"))

    trusted_instances = checkpoint(
        seed_instances.distinct().withColumn("confidence", F.lit(1.0))
    )
    trusted_count = trusted_instances.count()
    for _ in range(rounds):
        scores = _score_patterns(edges, trusted_instances)
        patterns = checkpoint(
            scores.filter(
                (scores.confidence >= min_confidence) & (scores.support >= min_support)
            )
        )
        candidates = trusted_instances.unionByName(
            _score_instances(edges, patterns, decay)
        )
        trusted_instances = checkpoint(
            candidates.groupBy("instance").agg(F.max("confidence").alias("confidence"))
        )
        previous_count = trusted_count
        trusted_count = trusted_instances.count()
        if trusted_count == previous_count:
            break

    span = F.struct(F.lit(DISCOVERED_KIND).alias("kind"), "start", "end")
    discovered_mentions = mentions.filter("kind IS NULL").join(
        trusted_instances, "instance", "left_semi"
    )
    discovered_spans = discovered_mentions.groupBy("key").agg(
        F.sort_array(F.collect_set(span)).alias("added")
    )
    known_mentions = F.filter("mentions", lambda mention: mention.kind.isNotNull())
    known_spans = F.transform(
        known_mentions, lambda mention: mention.dropFields("instance", "patterns")
    )
    documents = scanned_docs.join(discovered_spans, "key", "left").select(
        F.col("key.id").alias("doc_id"),
        F.concat(known_spans, F.coalesce("added", F.array())).alias("spans"),
    )
    return Findings(documents, patterns)


def _scan(texts: pa.Array) -> dict[str, list]:
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    return {
        "mentions": [
            find_mentions(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]
    }


def _score_patterns(edges: DataFrame, trusted_instances: DataFrame) -> DataFrame:
    """Score each pattern. Confidence is rounded so that summation order cannot affect the threshold check."""
    return (
        edges.join(trusted_instances, "instance", "left")
        .groupBy("pattern")
        .agg(
            F.round(F.sum("confidence") / (F.count("*") + 1), 6).alias("confidence"),
            F.count("confidence").alias("support"),
            F.count("*").alias("instances"),
        )
    )


def _score_instances(edges: DataFrame, patterns: DataFrame, decay: float) -> DataFrame:
    noisy_or = 1 - F.product(1 - F.col("confidence"))
    return (
        edges.join(patterns, "pattern")
        .groupBy("instance")
        .agg((decay * noisy_or).alias("confidence"))
    )
