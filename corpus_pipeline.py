"""Corpus preprocessing pipeline: toxicity filtering, line and near-duplicate removal, decontamination, tokenisation.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns. Nulls, duplicate rows and empty tables are handled by the underlying operators and
never fail a run.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT [--stages FOLDER]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.decontamination import drop_contaminated
from courtside.llm.documents import sha256
from courtside.llm.line_dedup import drop_common_lines
from courtside.llm.pieces import encode_pieces
from courtside.llm.queries import PIECE_MODEL, read_table, resolve_tokenizer_path
from courtside.llm.simhash import drop_near_duplicates
from courtside.llm.toxicity import drop_toxic
from courtside.scaling.groups import union_all
from courtside.scaling.scratch import Workspace, materialize
from courtside.session import build_session
from courtside.sources.warehouse import Warehouse


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. No-op if there are no toxic examples."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and update ``n_chars``. Documents left empty are kept."""
    document = F.col("document")
    if "n_chars" in docs.columns:
        length = F.length("document.text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars",
            F.when(F.col("n_dropped") > 0, length).otherwise(document["n_chars"]),
        )
    return (
        drop_common_lines(docs).select(document.alias("document")).select("document.*")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ``ids`` packed for training, with digests of the ids and decoded text."""
    encoded_df = encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL), packed=True, round_trip=True
    )
    digests = sha256("ids").alias("ids_sha256"), sha256("decoded").alias(
        "decoded_sha256"
    )
    return encoded_df.select("doc_id", "n_tokens", *digests, "ids")


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet on shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark, keep=1) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _update_input_manifest(spark: SparkSession, sf_dir: str, stored: Warehouse) -> int:
    """Write the manifest of non-empty input files if it is missing or stale, and return its commit timestamp."""
    metadata_columns = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    )
    tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels", "benchmark")
    )
    files_df = union_all(table.select(*metadata_columns) for table in tables).distinct()
    if (committed_at := stored.finished_at("inputs")) is not None:
        diff_df = (
            files_df.union(stored.read_table("inputs"))
            .groupBy(files_df.columns)
            .count()
            .filter("count = 1")
        )
        if diff_df.isEmpty():
            return committed_at
    stored.write_table("inputs", files_df)
    return stored.finished_at("inputs")


def resume(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Run the pipeline like ``run``, but checkpoint each stage under ``folder`` and skip completed stages.

    A checkpoint is reused only if it is no older than that of the previous stage. Adding, modifying or removing a
    documents, labels or benchmark file invalidates all stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    warehouse = Warehouse(spark, folder)
    upstream_committed_at = _update_input_manifest(spark, sf_dir, warehouse)
    for name, stage in STAGES:
        committed_at = warehouse.finished_at(name)
        if committed_at is None or committed_at < upstream_committed_at:
            warehouse.write_table(name, stage(spark, docs, sf_dir))
        docs = warehouse.read_table(name)
        upstream_committed_at = warehouse.finished_at(name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and tokenise a corpus.")
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    parser.add_argument(
        "--stages",
        metavar="FOLDER",
        help="keep the stages' tables here and skip the finished ones",
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    tokens_df = (
        resume(spark, args.data_dir, args.stages)
        if args.stages
        else run(spark, args.data_dir)
    )
    tokens_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
