"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory, and processes the
full output of the previous stage. Every stage but the last preserves its input columns, regardless
of their names. Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from reelkin.llm.corpus import read_corpus_table, read_labels
from reelkin.llm.decontamination import drop_contaminated
from reelkin.llm.near_dedup import drop_near_duplicates
from reelkin.llm.packing import tokenize_into_pieces, pack_pieces
from reelkin.llm.quality import drop_rejected, fit_quality_model, score_quality
from reelkin.llm.secret_model import fit_randomness_model, generate_training_samples
from reelkin.llm.secret_scan import redact_secrets
from reelkin.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from reelkin.sources.tables import write_table
from reelkin.sources.workspace import new_output_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and abusive documents, and those whose text is null or blank.

    If the directory has ``labels``, the classifier learns corpus-specific abusive terms from them.
    Duplicate rows are either all kept or all dropped.
    """
    model = fit_quality_model(docs, read_labels(spark, sf_dir))
    return drop_rejected(score_quality(docs, model))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Rows with null text are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No rows are dropped."""
    return redact_secrets(docs, fit_randomness_model(generate_training_samples(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ids and position.

    Null text is encoded as just the end-of-document token. Duplicate rows are all packed.
    """
    encoder = DocumentEncoder(spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return pack_pieces(tokenize_into_pieces(docs, encoder))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to a folder's documents. Each result is a table in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = new_output_path(spark, "pipeline")
    for name, apply_stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(apply_stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
