"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
preserve their input columns. See the operators' docstrings for how nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from conclave.llm import decontamination, jaccard, pieces, quality, secret_scan
from conclave.llm.queries import PIECE_MODEL
from conclave.plans import fingerprints
from conclave.queries.tables import read
from conclave.runtime.files import Versions
from conclave.runtime.workspace import new_shared_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy."""
    return quality.keep_good(docs, quality.STANDARD_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, preserving the rest of the document.

    An integer ``n_chars`` column is updated where it matched the original text length. Otherwise it is unchanged.
    """
    has_length_column = dict(docs.dtypes).get("n_chars") in ("int", "bigint")
    return secret_scan.redact(
        docs, length_column="n_chars" if has_length_column else None, verify=True
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, verified by round-trip decoding."""
    return pieces.encode(docs, PIECE_MODEL)


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result to a subdirectory of ``output``.

    A rerun with the same ``output`` skips completed stages, and fails if the input files have changed.
    """
    input_fingerprints = {
        name: fingerprints.fingerprint_files(spark, f"{sf_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    fingerprints.record_or_verify(spark, output, **input_fingerprints)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = Versions(spark, f"{output}/{name}")
        if stage_dir.latest() is None:
            stage(spark, docs, sf_dir).write.parquet(attempt_path := stage_dir.begin())
            stage_dir.finish(attempt_path)
        docs = spark.read.parquet(stage_dir.latest())
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Call ``run_pipeline`` with a new output directory in the shared workspace."""
    return run_pipeline(spark, sf_dir, new_shared_path(spark, "corpus"))
