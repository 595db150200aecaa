"""Queries that run each operator on a corpus, reducing large outputs to counts and digests."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from reelkin.llm import pii
from reelkin.llm.clustering import fit_centroids, with_inertia
from reelkin.llm.corpus import read_corpus_table, read_labels
from reelkin.llm.decontamination import find_contamination
from reelkin.llm.filter_audit import audit_filters
from reelkin.llm.language_model import score_documents
from reelkin.llm.near_dedup import cluster_near_duplicates
from reelkin.llm.packing import tokenize_into_pieces, pack_pieces
from reelkin.llm.pii_samples import generate_synthetic_samples
from reelkin.llm.quality import fit_quality_model, score_quality
from reelkin.llm.secret_model import fit_randomness_model, generate_training_samples
from reelkin.llm.substring_dedup import remove_repeated_passages
from reelkin.llm.suffix_dedup import remove_repeated_bytes
from reelkin.llm.token_store import read_token_store, write_token_store
from reelkin.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from reelkin.llm.top_k import top_k_search
from reelkin.sources.workspace import new_output_path


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read it back, with a token checksum per document."""
    path = new_output_path(spark, "tokens")
    encoder = DocumentEncoder(spark, get_tokenizer_path("word_bpe_49k.json"), end_id=2)
    write_token_store(_read_documents(spark, data_dir), path, encoder)
    return _with_checksum(read_token_store(spark, path))


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _n_removed(),
        _array_length(col("removed")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability, holding out one of seven folds from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 7
    return score_documents(
        _read_documents(spark, data_dir), is_training=~fold.eqNullSafe(2)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier on the corpus and return each document's scores and keep flag."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(docs, read_labels(spark, data_dir))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc.doc_id", "quality_score", "civility_score", "keep")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, carried=["doc_id"]
    ).select(
        "doc.doc_id",
        "n_words",
        _array_length(col("hit_words")).alias("n_hit"),
        _array_length(col("item_ids")).alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product of embeddings whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return top_k_search(embeddings, is_query=col("vec_id") % 100 == 0)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokenized corpus into 2,048-token sequences and return each piece's position."""
    encoder = DocumentEncoder(spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return pack_pieces(
        _with_checksum(tokenize_into_pieces(_read_documents(spark, data_dir), encoder))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 20-word passages that occurred earlier."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id", "n_words", _n_removed(), sha2("kept", 256).alias("kept_sha256")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of eight clusters and add a digest of the cluster's centroid."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    centroids = fit_centroids(
        embeddings, n_clusters=8, dimensions=64, rounds=10, seed=3
    )
    serialized = (",".join(map(str, vector)) for vector in centroids.vectors)
    digests = lit([hashlib.sha256(text.encode()).hexdigest() for text in serialized])
    assigned = with_inertia(centroids.assign(embeddings))
    return assigned.withColumn(
        "centroid_sha256", digests.cast("array<string>")[col("cluster")]
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what each of five filters removes under all 120 filter orderings."""
    return audit_filters(_read_documents(spark, data_dir), read_labels(spark, data_dir))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per rule, a digest of those matches and all PII spans."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    detections = pii.find_pii(docs, pii.fit_pii_model(generate_synthetic_samples(docs)))

    def rule_matches(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span.by_rule & span.kind.isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            _array_length(rule_matches(kind)).alias(f"n_{kind}")
            for kind in pii.RULE_KINDS
        ),
        sha2(_format_spans(rule_matches(*pii.RULE_KINDS)), 256).alias("base_sha256"),
        _format_spans(col("pii")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: format_string("%s:%d:%d", s.kind, s.start, s.end)
    )
    return array_join(formatted, ",")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_length(values: Column) -> Column:
    return size(values).cast("long")


def _n_removed() -> Column:
    total = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return total.alias("n_removed")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
