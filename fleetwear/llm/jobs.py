"""Jobs that run each corpus operator on its full input table with the production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.llm import quality
from fleetwear.llm.kneser_ney import fit_language_model, score_texts
from fleetwear.llm.line_runs import remove_repeated_runs
from fleetwear.llm.mentions import KINDS
from fleetwear.llm.mixing import plan_mix
from fleetwear.llm.packing import plan_shards, pack_pieces
from fleetwear.llm.personal_data import find_personal_data
from fleetwear.llm.projections import embedding_groups
from fleetwear.llm.simhash import simhash_groups
from fleetwear.llm.tables import read_table
from fleetwear.llm.tokens import tokenize_and_split
from fleetwear.llm.toxicity import fit_toxicity_model, score_toxicity
from fleetwear.llm.warc_records import PAGE_ID, REFERS_TO_PAGE_ID
from fleetwear.llm.web_archives import read_packages, write_packages

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality statistics and flag whether to keep it for training."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = quality.score_quality(
        docs, quality.fit_quality_model(docs, read_labels(spark, data_dir, "quality"))
    )
    return scored_df.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "quality_score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII spans in each document, detected by known format or by context."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(
        read_table(spark, data_dir, "documents")
    ).documents.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over four-word shingles are within Hamming distance 4."""
    groups_df = simhash_groups(read_table(spark, data_dir, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint.alias("fingerprint"), "component_id", "kept"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the runs of lines that occur earlier in the corpus."""
    deduplicated_df = remove_repeated_runs(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "removed_runs"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes when the sources are mixed at their target weights."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds, and with a unigram baseline."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(7) == 2
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages with payload deduplication, then read back each record's metadata."""
    records_df = read_packages(
        write_packages(read_table(spark, data_dir, "pages"), output_dir)
    )
    return records_df.select(
        records_df.headers[PAGE_ID.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        records_df.headers["warc-type"].alias("record_type"),
        records_df.headers[REFERS_TO_PAGE_ID.lower()].cast("long").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its toxic passages, training on four of five label folds."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(_assign_fold(5) != 0)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all document pieces into 2048-token sequences, replacing each piece's token ids with a checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces_df = tokenize_and_split(docs, tokenizer_path(tokenizer_dir))
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), plan_shards(docs)
    )


def read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read ``doc_id`` and the given column, aliased to ``label``, from the labels table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_column).alias("label")
    )


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by hashing its id. A null id is treated as an empty string."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % num_folds
