"""Build packed training sequences from raw documents: filter, deduplicate lines and documents, mix and pack.

Each stage takes the session, the previous stage's output, and the input table directory. All stages
but the last return only the ``documents`` columns; empty input produces empty output. See the
operators in :mod:`fleetwear.llm` for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.llm.jobs import SOURCE_WEIGHTS, read_labels, tokenizer_path
from fleetwear.llm.line_runs import remove_repeated_runs
from fleetwear.llm.mixing import plan_mix
from fleetwear.llm.packing import plan_shards, pack_pieces
from fleetwear.llm.quality import fit_quality_model, score_quality
from fleetwear.llm.simhash import drop_near_duplicates
from fleetwear.llm.tables import read_table
from fleetwear.llm.tokens import tokenize_and_split
from fleetwear.sources.workspace import Workspace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_COMPLETED_STAGES_FILE = "corpus/finished_stages.json"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    model = fit_quality_model(docs, read_labels(spark, sf_dir, "quality"))
    return score_quality(docs.select(*COLUMNS), model).filter("kept").select(*COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and recompute ``n_chars``. No rows are dropped."""
    deduplicated_df = remove_repeated_runs(docs.select(*COLUMNS))
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, up to three copies each. Documents with no words are dropped."""
    return plan_mix(docs, SOURCE_WEIGHTS).whole_documents(docs.select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and positions in packed 2048-token sequences."""
    chunks_df = tokenize_and_split(docs, tokenizer_path())
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), plan_shards(docs)
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run the pipeline on ``documents``. Each stage writes to ``corpus/<stage>``, which the next stage reads.

    With ``resume``, skip the stages completed by the last run in ``output_dir``.
    """
    workspace = Workspace.open(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    completed = (
        workspace.read_json(_COMPLETED_STAGES_FILE)
        if resume and workspace.exists(_COMPLETED_STAGES_FILE)
        else []
    )
    workspace.write_json(_COMPLETED_STAGES_FILE, completed)
    for name, stage in STAGES:
        if name not in completed:
            workspace.publish(stage(spark, docs, sf_dir), f"corpus/{name}")
            completed.append(name)
            workspace.write_json(_COMPLETED_STAGES_FILE, completed)
        docs = spark.read.parquet(workspace.require(f"corpus/{name}"))
    return docs
