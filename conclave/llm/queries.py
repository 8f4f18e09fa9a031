"""Queries that run each operator on a directory of tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    lit,
    sha2,
    size,
    transform,
    try_sum,
    when,
)

from conclave.llm import (
    chat,
    clustering,
    decontamination,
    jaccard,
    language_id,
    language_model,
    periodic_runs,
    pieces,
    quality,
    secret_scan,
    token_files,
    url_filter,
)
from conclave.queries.tables import read
from conclave.runtime.workspace import new_shared_path

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
PIECE_MODEL = "piece_bpe_32k.model"
# Longer than any real conversation. The window only prevents an oversized one from overloading a task.
CHAT_FORMAT = chat.ChatFormat(window_chars=1 << 21)
SITE_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's measurements and its results under the base and standard policies."""
    ledger = quality.write_ledger(
        read(spark, sf_dir, "documents"), new_shared_path(spark, "quality-ledger")
    )
    base_failed = ~quality.BASE_POLICY.keeps(col("failure_bits"))
    return quality.apply_policy(ledger, quality.STANDARD_POLICY).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            base_failed.alias("base_failed"),
            "kept",
            "failure_bits",
            "policy",
            "reasons",
        ),
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's location, length and checksum."""
    output_dir = new_shared_path(spark, "token-files")
    token_files.write_tokens(
        read(spark, sf_dir, "documents"), output_dir, WORD_TOKENIZER, END_ID
    )
    return token_files.read_tokens(spark, output_dir, with_ids=False)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with an interpolated trigram model trained on six sevenths of them."""
    is_train = crc32(col("doc_id").cast("string")) % 7 != 2
    scored = language_model.score_documents(read(spark, sf_dir, "documents"), is_train)
    train_tokens = lit(scored.train_tokens).cast("long").alias("train_tokens")
    return scored.documents.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify pages using the site list, falling back to rules mined from the labelled pages.

    A page's label comes from the site list or, if unlisted, from the review with the same id. Pages reviewed as
    toxic or low quality are labelled ``block``.
    """
    pages = read(spark, sf_dir, "pages").select("page_id", "url")
    sites = url_filter.create_site_list(spark, SITE_RULES)
    is_rejected = (col("toxic") == 1) | (col("quality") == 0)
    review = when(is_rejected, "block").when(~is_rejected, "allow").alias("review")
    reviews = read(spark, sf_dir, "labels").select(
        col("doc_id").alias("page_id"), review
    )
    labelled = pages.join(reviews, "page_id", "left").join(
        url_filter.label_listed_urls(pages, sites), "url", "left"
    )
    rules = url_filter.mine_rules(
        labelled.select("url", coalesce("verdict", "review").alias("verdict"))
    )
    return url_filter.classify_pages(pages, sites, rules).drop("url")


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return pieces.encode(read(spark, sf_dir, "documents"), PIECE_MODEL)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard.near_duplicate_groups(
        read(spark, sf_dir, "documents"), width=3, threshold=0.9
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or paraphrased."""
    return decontamination.flag_contaminated(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest of pattern matches, and all spans, including validated ones."""

    def filter_spans(*kinds: str):
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    pattern_spans = filter_spans(*secret_scan.PATTERN_KINDS)
    return secret_scan.find_secrets(
        read(spark, sf_dir, "documents"), with_names=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(secret_scan.listed(pattern_spans), 256).alias("base_sha256"),
        secret_scan.listed(col("spans")).alias("spans"),
        (size("spans") - size(pattern_spans)).cast("long").alias("n_confirmed"),
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters, with its distance, cluster and total inertia, and centroid digest."""
    assignments, centroids = clustering.cluster_embeddings(
        read(spark, sf_dir, "embeddings")
    )
    total_inertia = lit(centroids.agg(try_sum("inertia")).first()[0]).cast("long")
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
        "centroid_sha256"
    )
    stats = centroids.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        total_inertia.alias("inertia"),
        digest,
    )
    joined = assignments.join(broadcast(stats), "cluster")
    return joined.select(
        "vec_id", "cluster", "distance", *stats.columns[1:], "candidates"
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and digests of its runs and collapsed text."""
    doc_runs = periodic_runs.find_runs(docs).withColumn(
        "top", periodic_runs.most_repeated_run(col("runs"))
    )
    lines = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", run.start, run["length"], run.period),
    )
    return doc_runs.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "top.*",
        expr("1000 * top.length div top.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents using models trained on two thirds of them."""
    docs = read(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_models(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
