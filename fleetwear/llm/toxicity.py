"""Detect toxic passages as maximal-scoring segments of per-word log-odds.

Each word maps to several terms: the word itself and its prefix stems. A labelled document adds one vote
to each term it contains, plus one for every doubling of its distinct words with that stem. A term's log-odds
compare its toxic and clean votes, with a Dirichlet prior that shrinks rare terms towards neutral.

Words without clear evidence get a small penalty, so the cumulative score of clean text decreases, and one
linear scan finds all maximal-scoring segments (Ruzzo and Tompa, 1999). In clean text, the highest segment
score follows an extreme value distribution (Karlin and Altschul, 1990). This null distribution is fitted
to the clean examples and gives the significance of a passage, adjusted for text length.
"""

import math
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from types import ModuleType
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwear.llm.frames import sample_labelled_docs, unique_column_name
from fleetwear.llm.monotone_trees import sigmoid
from fleetwear.llm.text import (
    WORD_PATTERN,
    Words,
    chain_hash,
    hash_strings,
    make_text_udf,
    slice_batch,
)
from fleetwear.session import checkpoint

Votes = TypeVar("Votes", np.ndarray, Column)

UNLABELLED = 2

_STEM_CHARACTERS = (4, 6)
_SHINGLE_WORDS = 5
_PUNCTUATION = string.punctuation + "“”„‘’«»¡¿…"
# A term's score is its log-odds minus this many standard errors. Lexicon terms must score above _MIN_LOG_ODDS.
_STANDARD_ERRORS = 1.5
_MIN_LOG_ODDS = 1.0
_SEGMENTS_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, log_odds: double>>"
)


@dataclass(frozen=True)
class Prior:
    """Per-class pseudocounts added to every term, proportional to each class's observed votes."""

    clean: float
    toxic: float

    def log_odds(self, clean: Votes, toxic: Votes, functions: ModuleType = np) -> Votes:
        """Return a lower confidence bound on a term's log-odds. Pass ``pyspark.sql.functions`` for Column inputs."""
        clean = clean + self.clean
        toxic = toxic + self.toxic
        estimate = functions.log(toxic / clean) - math.log(self.toxic / self.clean)
        return estimate - _STANDARD_ERRORS * functions.sqrt(1 / toxic + 1 / clean)


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of terms that indicate toxicity, their ``votes`` per label, and the penalty for all other terms."""

    terms: np.ndarray
    votes: np.ndarray
    prior: Prior
    penalty: float

    def word_scores(self, words: Words, labels: np.ndarray) -> np.ndarray:
        """Return each word's highest term log-odds, or ``-penalty`` if none exceeds ``_MIN_LOG_ODDS``.

        Training documents are scored leave-one-out, so their scores are comparable to ``UNLABELLED`` ones.
        """
        form_codes, hashes_by_type = _extract_terms(words)
        max_log_odds = np.zeros(len(form_codes))
        for hashes in hashes_by_type if len(self.terms) else ():
            lexicon_indices = np.searchsorted(self.terms, hashes) % len(self.terms)
            matched = np.flatnonzero(
                (self.terms[lexicon_indices] == hashes)[form_codes]
            )
            term_indices, text_indices = (
                lexicon_indices[form_codes[matched]],
                words.owner[matched],
            )
            pairs, votes = _compute_votes(
                lexicon_indices, form_codes[matched], text_indices
            )
            own_votes = votes[np.searchsorted(pairs, term_indices << 32 | text_indices)]
            other_votes = (
                self.votes[term_indices, label]
                - own_votes * (labels[text_indices] == label)
                for label in (0, 1)
            )
            max_log_odds[matched] = np.maximum(
                max_log_odds[matched], self.prior.log_odds(*other_votes)
            )
        return np.where(max_log_odds > _MIN_LOG_ODDS, max_log_odds, -self.penalty)

    def segments(
        self, texts: pa.Array, labels: pa.Array
    ) -> dict[str, np.ndarray | list]:
        """Return each text's word count and maximal segments as (start, end, score), with offsets in code points."""
        words = Words.of(texts)
        segments_by_text = [[] for _ in range(len(texts))]
        scores = self.word_scores(words, labels.to_numpy())
        ends = np.cumsum(words.counts)
        for row in np.unique(words.owner[scores > 0]):
            spans = np.fromiter(
                map(re.Match.span, re.finditer(WORD_PATTERN, texts[row].as_py())),
                (np.int64, 2),
            )
            segments = maximal_segments(
                scores[ends[row] - words.counts[row] : ends[row]]
            )
            segments_by_text[row] = [
                (spans[first, 0], spans[last, 1], total)
                for first, last, total in segments
            ]
        return {"n_words": words.counts, "segments": segments_by_text}


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores.

    A clean text of ``n`` words is expected to have ``rate * n * exp(-decay * s)`` segments scoring above ``s``.
    """

    rate: float
    decay: float

    def surprise(self, segment: Column, n_words: Column) -> Column:
        """Return the negative log of the expected number of segments scoring this high (the E-value)."""
        return self.decay * segment["log_odds"] - F.log(self.rate * n_words)

    def p_value(self, segment: Column, n_words: Column) -> Column:
        """Return the probability that a clean text of this length has a segment scoring at least this high."""
        return -F.expm1(-F.exp(-self.surprise(segment, n_words)))

    def evidence(self, scan: Column) -> Column:
        """Return ``log1p`` of the sum of the positive surprise values of a text's segments."""
        surprises = F.transform(
            scan["segments"], lambda segment: self.surprise(segment, scan["n_words"])
        )
        return F.log1p(
            F.aggregate(
                surprises, F.lit(0.0), lambda acc, x: acc + F.greatest(x, F.lit(0.0))
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a null distribution for clean text, and a logistic calibration from evidence to probability."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 200_000,
    max_terms: int = 200_000,
    prior: float = 2.0,
    penalty: float = 0.02,
) -> ToxicityModel:
    """Train a toxicity model on ``labels`` (``doc_id``, ``label``: 1 toxic, 0 clean) and the matching documents.

    Training uses at most ``max_training_rows`` labelled documents and keeps the ``max_terms`` most
    informative terms. ``prior`` is the total pseudocount per term, split between the classes in proportion
    to their sizes. Duplicate texts count once. Null and conflicting labels are ignored. A model trained
    without toxic examples flags nothing as toxic.
    """
    examples = _drop_near_duplicates(
        sample_labelled_docs(docs, labels, max_training_rows)
    )
    lexicon = _fit_lexicon(examples, max_terms, prior, penalty)
    scans = checkpoint(
        examples.select(
            "label",
            make_text_udf(lexicon.segments, _SEGMENTS_SCHEMA)("text", "label").alias(
                "scan"
            ),
        )
    )
    null_dist = _fit_null_distribution(scans.filter("label = 0"))
    evidence_counts = scans.groupBy(
        "label", F.round(null_dist.evidence(F.col("scan")), 3).alias("evidence")
    ).count()
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_calibration_curve(
            *np.array(sorted(evidence_counts.collect())).reshape(-1, 3).T
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, significance: float = 0.01
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``passages`` with a p-value of at most ``significance``.

    Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``p_value``. If two
    nested segments have the same score, the inner one is reported.

    Only ``text`` is read, without truncation, so null ids and duplicate rows pass through. Null or empty
    texts get no passages and the minimum score. Existing columns with the same names are overwritten.
    Empty input returns an empty DataFrame.
    """
    scan_col_name = unique_column_name(docs, "_scan")
    scanned_df = docs.withColumn(
        scan_col_name,
        make_text_udf(model.lexicon.segments, _SEGMENTS_SCHEMA)(
            "text", F.lit(UNLABELLED)
        ),
    )
    scan, null_dist = F.col(scan_col_name), model.law
    segments = F.transform(
        scan["segments"],
        lambda segment: segment.withField(
            "p_value", null_dist.p_value(segment, scan["n_words"])
        ),
    )
    output_columns = {
        "score": 1
        / (1 + F.exp(-model.intercept - model.slope * null_dist.evidence(scan))),
        "passages": F.filter(
            segments, lambda segment: segment["p_value"] <= significance
        ),
    }
    return scanned_df.withColumns(output_columns).drop(scan_col_name)


class _Segment(NamedTuple):
    first: int
    last: int
    low: float
    high: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of every maximal-scoring segment, in linear time.

    ``low`` and ``high`` are the prefix sums before and after a segment. ``lower`` is the index of the
    nearest previous segment with a smaller ``low``, which lets the search skip the segments in between.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    segments: list[_Segment] = []
    for last, low, high in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        first, lower = last, len(segments) - 1
        while lower >= 0:
            previous = segments[lower]
            if previous.low < low:
                if previous.high >= high:
                    break
                first, low = previous.first, previous.low
                del segments[lower:]
            lower = previous.lower
        segments.append(_Segment(first, last, low, high, lower))
    return [
        (segment.first, segment.last, segment.high - segment.low)
        for segment in segments
    ]


def _extract_terms(words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the code of each word's normalized form, and the forms' hashes for each term type.

    Normalization lowercases and trims punctuation. The term types are the full word and each stem length.
    """
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.distinct), _PUNCTUATION
    ).dictionary_encode()
    hashes_by_type = [hash_strings(normalized.dictionary)]
    for length in _STEM_CHARACTERS:
        stems = pc.utf8_slice_codeunits(
            normalized.dictionary, 0, length
        ).dictionary_encode()
        hashes_by_type.append(
            chain_hash(hash_strings(stems.dictionary), np.uint64(length))[
                stems.indices.to_numpy()
            ]
        )
    return normalized.indices.to_numpy().astype(np.int64)[words.codes], [
        hashes.view(np.int64) for hashes in hashes_by_type
    ]


def _compute_votes(
    form_to_term: np.ndarray, form_codes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (term, text) pairs packed as ``term << 32 | text``, and each pair's votes."""
    form_text_pairs = np.sort(form_codes << 32 | text_indices)
    pair_forms, pair_texts = np.divmod(
        form_text_pairs[np.diff(form_text_pairs, prepend=-1) != 0], 2**32
    )
    pairs, n_distinct_forms = np.unique(
        form_to_term[pair_forms] << 32 | pair_texts, return_counts=True
    )
    return pairs, 1 + np.ceil(np.log2(n_distinct_forms)).astype(np.int64)


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate by label and MinHash. Near-duplicates of a toxic text would inflate the scores of all its words."""

    def compute_minhash(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words.of(texts)
        shingles = hashes = hash_strings(words.distinct)[words.codes]
        for _ in range(_SHINGLE_WORDS - 1):
            shingles = chain_hash(
                np.where(np.diff(words.owner, prepend=-1), 0, np.roll(shingles, 1)),
                hashes,
            )
        minhash = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(minhash, words.owner, shingles.view(np.int64))
        return {"least": minhash}

    signatures = examples.select(
        "doc_id",
        "label",
        make_text_udf(compute_minhash, "least long")("text").least.alias("least"),
    )
    signatures_by_id = signatures.groupBy("doc_id", "label").agg(
        F.min("least").alias("least"), F.count("*").alias("rows")
    )
    representatives = signatures_by_id.groupBy("label", "least").agg(
        F.min(F.struct("doc_id", "rows")).alias("first")
    )
    selected_ids = checkpoint(representatives.select("first.*"))
    unique_id_df, duplicate_id_df = (
        examples.join(
            F.broadcast(selected_ids.filter(condition)), "doc_id", "left_semi"
        )
        for condition in ("rows = 1", "rows > 1")
    )
    # Text is only shuffled for ids that have multiple rows.
    return unique_id_df.unionByName(
        duplicate_id_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per slice and term: clean votes, toxic votes and the maximum from any one clean text."""
    for batch in batches:
        for texts, labels in slice_batch(batch["text"], batch["label"], size=8 * 2**20):
            words = Words.of(texts)
            form_codes, hashes_by_type = _extract_terms(words)
            for hashes in hashes_by_type:
                terms, form_to_term = np.unique(hashes, return_inverse=True)
                pairs, votes = _compute_votes(form_to_term, form_codes, words.owner)
                term_indices, text_indices = np.divmod(pairs, 2**32)
                toxic = votes * labels.to_numpy()[text_indices]
                starts = np.flatnonzero(np.diff(term_indices, prepend=-1))
                sums = {
                    "clean": np.add.reduceat(votes - toxic, starts),
                    "toxic": np.add.reduceat(toxic, starts),
                }
                yield pa.record_batch(
                    {
                        "term": terms,
                        **sums,
                        "of_one": np.maximum.reduceat(votes - toxic, starts),
                    }
                )


def _fit_lexicon(
    examples: DataFrame, max_terms: int, pseudocount: float, penalty: float
) -> Lexicon:
    partial_counts = examples.mapInArrow(
        _count_terms, "term long, clean long, toxic long, of_one long"
    )
    sums = (F.sum(name).alias(name) for name in ("clean", "toxic"))
    counts = checkpoint(
        partial_counts.groupBy("term").agg(*sums, F.max("of_one").alias("of_one"))
    )
    totals = [
        (total or 0) + 1 for total in counts.agg(F.sum("clean"), F.sum("toxic")).first()
    ]
    prior = Prior(*(pseudocount * total / sum(totals) for total in totals))

    # Leave-one-out scoring also needs terms that only pass the threshold without one clean document's votes.
    candidates = counts.filter(
        prior.log_odds(counts.clean - counts.of_one, counts.toxic, F) > _MIN_LOG_ODDS
    )
    weight = counts.toxic * prior.log_odds(counts.clean, counts.toxic, F)
    top_terms = (
        candidates.orderBy(F.desc(weight), "term")
        .limit(max_terms)
        .select("term", "clean", "toxic")
    )
    terms, *votes = (
        column.to_numpy() for column in top_terms.toArrow().sort_by("term").columns
    )
    return Lexicon(terms, np.column_stack(votes), prior, penalty)


def _fit_null_distribution(clean_scans: DataFrame) -> ExtremeValueDistribution:
    """Fit the score excess over ``_MIN_LOG_ODDS`` by maximum likelihood, adding one pseudo-observation of excess 1."""
    excess = F.aggregate(
        "scan.segments",
        F.lit(0.0),
        lambda acc, segment: acc + segment["log_odds"] - _MIN_LOG_ODDS,
    )
    sums = clean_scans.agg(
        F.sum("scan.n_words"), F.sum(F.size("scan.segments")), F.sum(excess)
    ).first()
    n_words, n_segments, total_excess = ((total or 0) + 1 for total in sums)
    decay = n_segments / total_excess
    return ExtremeValueDistribution(
        n_segments / n_words * math.exp(decay * _MIN_LOG_ODDS), decay
    )


def _fit_calibration_curve(
    labels: np.ndarray, evidence: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method and return its intercept and non-negative slope.

    Weak L2 regularization shrinks the coefficients towards a prior that predicts below 0.5 at zero evidence.
    """
    design = np.column_stack([np.ones(len(labels)), evidence])
    prior_coefs = np.array([-2.0, 1.0])
    reg_param = 0.001

    def loss(coefs: np.ndarray) -> float:
        margin = design @ coefs
        return (
            counts @ (np.logaddexp(0, margin) - labels * margin)
            + reg_param * np.square(coefs - prior_coefs).sum() / 2
        )

    coefs = prior_coefs
    for _ in range(50):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (counts * (probs - labels)) + reg_param * (
            coefs - prior_coefs
        )
        step = np.linalg.solve(
            (design.T * counts * probs * (1 - probs)) @ design + reg_param * np.eye(2),
            gradient,
        )
        coefs = min((coefs - step / 2**halvings for halvings in range(12)), key=loss)
    return float(coefs[0]), max(float(coefs[1]), 0.0)
