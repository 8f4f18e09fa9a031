"""Command-line interface: ``python -m conclave.llm JOB INPUT OUTPUT``. Tables are Parquet; OUTPUT must not exist."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from conclave.llm import (
    chat,
    clustering,
    decontamination,
    jaccard,
    language_id,
    language_model,
    licenses,
    periodic_runs,
    pieces,
    quality,
    secret_scan,
    token_files,
    url_filter,
)
from conclave.runtime.scratch import Scratch
from conclave.runtime.session import build_session

OPTIONS = {
    "--policy": {
        "choices": list(quality.POLICIES),
        "default": quality.STANDARD_POLICY.version,
    },
    "--tokenizer": {
        "required": True,
        "help": "a path, or the name of a file in TOKENIZER_DIR",
    },
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that follows each document",
    },
    "--training": {
        "default": "true",
        "help": "a SQL condition for the rows to learn from",
    },
    "--order": {"type": int, "default": 3},
    "--model": {
        "help": "the folder of a model from train-model; without it, one is learned from the input"
    },
    "--labels": {"required": True, "help": "a table of url and verdict"},
    "--sites": {"help": "a table of host, path and verdict"},
    "--width": {"type": int, "default": 5, "help": "the words of a shingle"},
    "--threshold": {"type": float, "default": 0.8},
    "--learn-end": {
        "action": "store_true",
        "help": "put the assistant's end markers under the loss mask",
    },
    "--benchmark": {
        "required": True,
        "help": "a table of item_id, text and optionally answer",
    },
    "--labelled": {"required": True, "help": "a table of text and lang"},
    "--min-words": {"type": int, "default": periodic_runs.RunRule.min_words},
    "--min-repeats": {"type": int, "default": periodic_runs.RunRule.min_repeats},
    "--dimensions": {"type": int, "default": clustering.Clustering.width},
    "--clusters": {"type": int, "default": clustering.Clustering.clusters},
    "--rounds": {"type": int, "default": clustering.Clustering.rounds},
    "--centroids": {
        "required": True,
        "help": "the table of centroids that the cluster job wrote",
    },
}


def measure(docs: DataFrame, args) -> None:
    """Write the document quality ledger and show per-rule ablations for a policy."""
    ledger = quality.write_ledger(docs, args.output)
    quality.compute_rule_ablations(ledger, quality.POLICIES[args.policy]).orderBy(
        "rule"
    ).show(len(quality.RULES), truncate=False)


def keep_good(docs: DataFrame, args) -> DataFrame:
    """Keep the documents that pass a quality policy."""
    return quality.keep_good(docs, quality.POLICIES[args.policy])


def deduplicate(docs: DataFrame, args) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return jaccard.drop_near_duplicates(docs, args.width, args.threshold)


def decontaminate(docs: DataFrame, args) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, docs.sparkSession.read.parquet(args.benchmark)
    )


def redact(docs: DataFrame, args) -> DataFrame:
    """Replace secrets in documents with a redaction marker."""
    return secret_scan.redact(docs)


def train_model(docs: DataFrame, args) -> None:
    """Train an n-gram model on documents and save it."""
    language_model.train_model(docs.filter(args.training), args.output, args.order)


def score(docs: DataFrame, args) -> DataFrame:
    """Score documents with a saved n-gram model, or with one trained on a subset of the input."""
    if args.model:
        return language_model.LanguageModel.load(docs.sparkSession, args.model).score(
            docs
        )
    return language_model.score_documents(
        docs, expr(args.training), args.order
    ).documents


def judge_urls(pages: DataFrame, args) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using a site list and rules mined from labelled URLs."""
    spark = pages.sparkSession
    sites = (
        spark.read.parquet(args.sites)
        if args.sites
        else url_filter.create_site_list(spark, [])
    )
    return url_filter.classify_pages(
        pages, sites, url_filter.mine_rules(spark.read.parquet(args.labels))
    )


def scan_licenses(files: DataFrame, args) -> DataFrame:
    """Detect the license of each file in a table of doc_id, path and text."""
    return licenses.scan_licenses(files)


def format_chats(turns: DataFrame, args) -> DataFrame:
    """Convert a table of conv_id, turn, role and text to token ids with loss masks."""
    return chat.format_conversations(
        turns, chat.ChatFormat(args.tokenizer, learn_end=args.learn_end)
    )


def encode_pieces(docs: DataFrame, args) -> None:
    """Tokenize each document with a SentencePiece model."""
    with Scratch(docs.sparkSession, "pieces") as scratch:
        pieces.encode(docs, args.tokenizer, scratch).write.parquet(args.output)


def write_tokens(docs: DataFrame, args) -> None:
    """Write documents as binary token files."""
    token_files.write_tokens(docs, args.output, args.tokenizer, args.end_id)


def cluster(embeddings: DataFrame, args) -> None:
    """Cluster a table of vec_id and embedding, and write the cluster assignments and centroids."""
    config = clustering.Clustering(args.dimensions, args.clusters, args.rounds)
    for name, table in (
        clustering.cluster_embeddings(embeddings, config)._asdict().items()
    ):
        table.write.parquet(f"{args.output}/{name}")


def assign_clusters(embeddings: DataFrame, args) -> DataFrame:
    """Assign each row in a table of vec_id and embedding to the nearest centroid from a previous clustering run."""
    config = clustering.Clustering(args.dimensions, args.clusters)
    return clustering.nearest_centroids(
        embeddings, embeddings.sparkSession.read.parquet(args.centroids), config
    )


def collapse_runs(docs: DataFrame, args) -> DataFrame:
    """List each document's periodic runs and return its words with the repeats removed."""
    return periodic_runs.find_runs(
        docs, periodic_runs.RunRule(args.min_words, args.min_repeats)
    )


def remove_repeats(docs: DataFrame, args) -> DataFrame:
    """Truncate each periodic run to its first period, leaving the rest of the document unchanged."""
    return periodic_runs.remove_repeats(
        docs, periodic_runs.RunRule(args.min_words, args.min_repeats)
    )


def identify_languages(docs: DataFrame, args) -> DataFrame:
    """Identify each document's language using models trained on labelled documents."""
    models = language_id.fit_language_models(
        docs.sparkSession.read.parquet(args.labelled)
    )
    return language_id.identify_languages(docs, models)


JOBS = {
    measure: "--policy",
    keep_good: "--policy",
    deduplicate: "--width --threshold",
    decontaminate: "--benchmark",
    redact: "",
    train_model: "--training --order",
    score: "--model --training --order",
    judge_urls: "--labels --sites",
    scan_licenses: "",
    format_chats: "--tokenizer --learn-end",
    encode_pieces: "--tokenizer",
    write_tokens: "--tokenizer --end-id",
    cluster: "--dimensions --clusters --rounds",
    assign_clusters: "--centroids --dimensions --clusters",
    collapse_runs: "--min-words --min-repeats",
    remove_repeats: "--min-words --min-repeats",
    identify_languages: "--labelled",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="conclave.llm", description="Prepare text for training on Spark."
    )
    parser.add_argument(
        "--master", help="such as 'local[8]'; by default what spark-submit was given"
    )
    commands = parser.add_subparsers(required=True)
    for job, options in JOBS.items():
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for option in ("input", "output", *options.split()):
            command.add_argument(option, **OPTIONS.get(option, {}))
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(master=args.master)
    if (result := args.job(spark.read.parquet(args.input), args)) is not None:
        result.write.parquet(args.output)
