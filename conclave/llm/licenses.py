"""Detect each file's licence from its own notice, falling back to the licence file in the nearest ancestor directory.

A *notice* is any sentence, paragraph or comment block anywhere in the text, or the full text of a licence file.
Notices and templates are sparse TF-IDF vectors of unigrams and bigrams, and their cosine similarities are computed
with an equi-join on the term. Duplicate notices, which are very common in code corpora, are scored once. Joins on
skewed keys (a very common notice or a very large directory) are spread across tasks.

A single rare word can dominate the similarity: the German "mit" scores highly against "MIT License". A notice must
therefore also contain half of the template's terms, unless it is *declared*, meaning that it contains licensing
keywords or is a full licence file. The prefilter only skips text that provably cannot match any template.

A file that claims its own licence never inherits one: if the claim matches no template, it gets ``NOASSERTION``.
Each identifier in an SPDX expression is scored separately and must match exactly; the strictest takes precedence.

Input rows have ``doc_id, path, text``; other columns are ignored. A null text has no notice, and a null path neither
provides nor inherits a licence. Null and duplicate ids are handled by ``deduplicate_by_id``. Ties are broken by
licence and then by path, both descending. Empty input returns no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    ln,
    log1p,
    lower,
    max_by,
    md5,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from conclave.llm.corpus import deduplicate_by_id, texts
from conclave.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    SPDX_TEMPLATE,
    standard_templates,
)
from conclave.runtime.joins import HotKeys, broadcast_if_small
from conclave.runtime.scratch import Scratch
from conclave.runtime.workspace import create_small_dataframe

UNKNOWN_LICENSE = "NOASSERTION"
LICENSE_CUE_PATTERN = (
    r"(?i)licen[cs]|rights reserved|permission|redistribut|public domain"
)
LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_]([\w-]|\.(?=\d))*+)?(\.(txt|md|rst|lesser|lib))?$"
LICENSE_CLAIM_PATTERN = (
    r"(?m)(?i:licen[cs]ed\s+under|under\s+the\s+terms\s+of|^\W{0,9}licen[cs]e\s*:)"
    r"|(?i:(?:released|distributed|published|available)\s+under\s+(?:the\s+|an?\s+)?)(?:\p{Lu}|.{0,60}(?i:licen[cs]e))"
)
IDENTIFIER_PATTERN = r"[A-Za-z0-9][\w.+:-]*+"
SPDX_TAG_PATTERN = rf"(?i)SPDX-License-Identifier:[ \t(]*+({IDENTIFIER_PATTERN}(?:[ \t)]++(?:AND|OR|WITH)[ \t(]++{IDENTIFIER_PATTERN})*+)"
# Matches the non-licence parts of an SPDX expression: operators, exceptions, and the -only and -or-later suffixes.
SPDX_QUALIFIER_PATTERN = rf"(?i)\sWITH[\s(]++{IDENTIFIER_PATTERN}|(?<=[\s)])(?:AND|OR)(?=[\s(])|-only\b|-or-later\b"
# Ordered from least to most strict. An unknown family ranks as stricter than all of these.
FAMILIES_BY_STRICTNESS = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
)
SENTENCE_END_PATTERN = r"\n|(?<=[.!?])\s+(?=\p{Lu})"
# A line without letters or digits, such as a bare comment marker, also ends a paragraph.
PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
COMMENT_BLOCK_PATTERN = (
    r"(?ms)/\*.*?(?:\*/|\z)|^[ \t]*+(?:#|//|--|;).*?(?:\n(?![ \t]*+(?:#|//|--|;))|\z)"
)
# The copyright holder and year vary between files and are irrelevant to the licence terms.
COPYRIGHT_PATTERN = r"(?i)(?:copyright|©)[ \t]*+(?:\(c\)|©)?[ \t]*+\d{4}.{0,100}?(?=all rights|licen[cs]|released|\. |\n|$)"
WORD_PATTERN = r"\p{L}+|\p{N}+(?:\.\p{N}+)?"
# Sample size for estimating word frequencies. A poor estimate affects run time but not results.
GLANCE_FILES, GLANCE_CHARACTERS = 1000, 4000
TEMPLATE_KEYS = ("license", "family", "form")


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _term_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Return each unigram and bigram in ``text`` as ``term``, with its sublinear term frequency ``tf``."""
    words = col("words")
    tokens = _tokenize(col("text"))
    bigrams = transform(
        F.slice(words, 2, size(words)), lambda word, i: concat_ws(" ", words[i], word)
    )
    terms = df.select(*keys, explode(array(tokens)).alias("words"))
    terms = terms.select(*keys, explode(concat(words, bigrams)).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + ln(count("*"))).alias("tf"))


def _template_terms(templates: DataFrame) -> DataFrame:
    templates = (
        templates.select("license", "family", "text")
        .dropna(subset=["license", "text"])
        .distinct()
    )
    return _term_counts(templates.withColumn("form", md5("text")), *TEMPLATE_KEYS)


def _select_prefilter_words(terms: DataFrame, files: DataFrame) -> list[str]:
    """Return words such that any text with half of a template's terms contains at least one of them.

    Such a text must overlap every strict majority of the template's terms, so use the majority with the rarest words.
    """
    sample = files.select(substring("text", 1, GLANCE_CHARACTERS).alias("text")).limit(
        GLANCE_FILES
    )
    word_counts = (
        sample.select(explode(_tokenize(col("text"))).alias("word"))
        .groupBy("word")
        .count()
    )
    term_words = terms.withColumn("word", explode(split("term", " "))).join(
        word_counts, "word", "left"
    )
    rarity = struct(coalesce("count", lit(0)), -length("word"), "word")
    rarest_words = term_words.groupBy(*TEMPLATE_KEYS, "term").agg(
        F.min(rarity).alias("rarest")
    )
    majority = F.slice(
        sort_array(collect_list("rarest")).word, 1, expr("int(count(*) div 2) + 1")
    )
    words = (
        rarest_words.groupBy(*TEMPLATE_KEYS)
        .agg(majority.alias("words"))
        .select(explode("words"))
        .distinct()
    )
    return [word for (word,) in words.collect()]


def _extract_notices(
    files: DataFrame, prefilter_words: list[str], cue_pattern: str
) -> DataFrame:
    """Extract the notices that could match a template or that claim a licence (flagged by ``claims``).

    Rows have ``doc_id, text, declared`` and ``notice``, a hash of the last two. ``tagged`` flags SPDX identifiers.
    """

    def could_match(text: Column) -> Column:
        return exists(
            _tokenize(text), lambda word: word.isin(*prefilter_words, "under")
        ) | text.rlike(cue_pattern)

    def build_notice(
        text: Column,
        declared: Column | bool,
        claims: Column | bool,
        tagged: bool = False,
    ) -> Column:
        flags = {"declared": declared, "claims": claims, "tagged": tagged}
        return struct(
            text.alias("text"), *(lit(flag).alias(name) for name, flag in flags.items())
        )

    is_license_file = coalesce(col("path").rlike(LICENSE_FILE_PATTERN), lit(False))
    text = col("text")
    cleaned = array(regexp_replace("text", COPYRIGHT_PATTERN, ""))
    candidates = files.withColumn(
        "text",
        explode(
            F.filter(cleaned, lambda content: is_license_file | could_match(content))
        ),
    )
    blocks = regexp_extract_all("text", lit(COMMENT_BLOCK_PATTERN), 0)
    parts = array_distinct(
        concat(
            split("text", SENTENCE_END_PATTERN),
            split("text", PARAGRAPH_END_PATTERN),
            blocks,
        )
    )
    parts = F.filter(parts, could_match)
    parts = transform(
        parts,
        lambda part: build_notice(
            part, part.rlike(cue_pattern), part.rlike(LICENSE_CLAIM_PATTERN)
        ),
    )
    full_text_notice = when(
        is_license_file, array(build_notice(text, True, False))
    ).otherwise(array())
    expressions = regexp_replace(
        array_join(regexp_extract_all("text", lit(SPDX_TAG_PATTERN)), " "),
        SPDX_QUALIFIER_PATTERN,
        "",
    )
    spdx_ids = array_distinct(
        regexp_extract_all(expressions, lit(IDENTIFIER_PATTERN), 0)
    )
    tags = transform(
        spdx_ids,
        lambda spdx_id: build_notice(
            concat(lit(SPDX_TEMPLATE.format("")), spdx_id), True, True, True
        ),
    )
    notices = candidates.select("doc_id", inline(concat(parts, full_text_notice, tags)))
    return notices.withColumn(
        "notice", unhex(md5(concat(col("declared").cast("string"), text)))
    )


def match_notices(
    notices: DataFrame, terms: DataFrame, min_cosine: float, scratch: Scratch
) -> DataFrame:
    """Return ``license, family, cosine, evidence`` for each notice's best template scoring at least ``min_cosine``.

    ``notices`` has ``notice, text, declared``, and ``terms`` is the materialized table of template terms.
    IDF is computed across licences, so distinguishing terms get the most weight; out-of-vocabulary terms get the
    maximum IDF. ``evidence`` is the scalar projection of the notice vector onto the template vector.
    """
    license_count = lit(float(terms.select("license").distinct().count()))
    idf = scratch.table(
        terms.groupBy("term").agg(
            log1p(license_count / count_distinct("license")).alias("idf")
        )
    )
    weighted = terms.join(idf, "term").withColumn("weight", col("tf") * col("idf"))
    norms = weighted.groupBy("license", "form").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("norm")
    )
    sizes = terms.groupBy("license", "form").agg(count_distinct("term").alias("size"))
    index = weighted.join(norms, ["license", "form"]).join(sizes, ["license", "form"])
    index = scratch.table(
        index.selectExpr(
            "term", "license", "family", "form", "size", "weight / norm AS unit"
        )
    )

    # Partition by notice so that its terms are counted, joined and summed without another shuffle.
    # An explicit count stops Spark from coalescing partitions based on their size before the terms are exploded.
    spark = notices.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    vectors = _term_counts(
        notices.repartition(num_partitions, "notice"), "notice", "declared"
    )
    vectors = vectors.join(
        broadcast_if_small(idf, octet_length("term")), "term", "left"
    )
    weight = (col("tf") * coalesce("idf", log1p(license_count))).alias("weight")
    vectors = vectors.groupBy("notice", "declared").agg(
        sqrt(F.sum(weight**2)).alias("norm"),
        sqrt(F.sum(when(isnotnull("idf"), weight**2))).alias("known_norm"),
        collect_list(when(isnotnull("idf"), struct("term", weight))).alias("known"),
    )
    # The in-vocabulary fraction of a vector's norm is an upper bound on its cosine similarity to any template.
    candidates = vectors.filter(col("known_norm") >= min_cosine * col("norm"))
    products = candidates.select("notice", "declared", "norm", inline("known")).join(
        broadcast_if_small(
            index, octet_length(concat_ws("", "term", "license", "family", "form"))
        ),
        "term",
    )
    scores = products.groupBy("notice", "declared", "norm", *TEMPLATE_KEYS, "size")
    scores = scores.agg(
        F.sum(col("weight") * col("unit")).alias("along"), count("*").alias("shared")
    )
    scores = scores.filter(col("declared") | (2 * col("shared") >= col("size")))
    scores = scores.withColumns(
        {
            "cosine": F.round(col("along") / col("norm"), 9),
            "evidence": F.round("along", 6),
        }
    )
    best = F.max(struct("cosine", "evidence", "license", "family")).alias("best")
    return (
        scores.filter(col("cosine") >= min_cosine)
        .groupBy("notice")
        .agg(best)
        .select("notice", "best.*")
    )


def _resolve_file_licenses(notices: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``own``, the file's top-ranked notice, whose ``license`` is null if it is unmatched."""
    is_inexact_tag = col("tagged") & (col("cosine") < 1)
    candidates = HotKeys(notices, ["notice"], "doc_id").join(
        notices.drop("text"), matches, "left"
    )
    candidates = candidates.filter(isnotnull("license") | col("claims"))
    candidates = candidates.withColumns(
        {
            name: when(~is_inexact_tag, col(name))
            for name in ("license", "family", "cosine")
        }
    )
    strictness = nullif(
        array_position(lit(list(FAMILIES_BY_STRICTNESS)), col("family")), lit(0)
    )
    tag_rank = when(
        col("tagged"), coalesce(strictness, lit(len(FAMILIES_BY_STRICTNESS) + 1))
    ).alias("by_tag")
    ranked = struct(
        tag_rank,
        (col("license") != ALL_RIGHTS_RESERVED).alias("grants"),
        "evidence",
        "license",
        "family",
        "cosine",
    )
    return candidates.groupBy("doc_id").agg(F.max(ranked).alias("own"))


def _directory_parts(path: Column) -> Column:
    """Return the directory components of a file path, excluding empty and ``.`` components."""
    parts = split(path, "/")
    return F.filter(
        F.slice(parts, 1, size(parts) - 1), lambda part: ~part.isin("", ".")
    )


def _resolve_inherited_licenses(files: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``directory`` with its nearest licence file as ``above``, even if that licence is unrecognised."""
    license_files = files.filter(col("path").rlike(LICENSE_FILE_PATTERN)).groupBy(
        col("directory").alias("ancestor")
    )
    license_files = scratch.table(
        license_files.agg(F.max(struct("own", "path")).alias("above"))
    )
    parts = split("directory", "/")
    ancestors = transform(
        parts, lambda _, depth: array_join(F.slice(parts, 1, depth + 1), "/")
    )
    paths = (
        files.select("directory")
        .distinct()
        .select("directory", posexplode(ancestors).alias("depth", "ancestor"))
    )
    by_directory = paths.join(
        broadcast_if_small(license_files, 2 * octet_length("above.path")), "ancestor"
    ).groupBy("directory")
    return scratch.table(by_directory.agg(max_by("above", "depth").alias("above")))


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_cosine: float = 0.6,
    cue_pattern: str = LICENSE_CUE_PATTERN,
) -> DataFrame:
    """Return ``doc_id, path, license, family, origin, source_path, cosine`` for each file.

    ``origin`` is ``notice``, ``inherited`` or ``none``, and ``source_path`` is the file the licence came from. Within
    a file, SPDX tags rank above prose, grants rank above "all rights reserved", and ties go to the highest evidence.
    Files without a recognised licence get ``NOASSERTION``. ``templates`` has ``license, family, text``. Notices that
    match ``cue_pattern`` can match a template with fewer than half of its terms.
    """
    if templates is None:
        templates = create_small_dataframe(
            "license string, family string, text string", standard_templates()
        )
    files = texts(deduplicate_by_id(files), col("path").cast("string").alias("path"))
    with Scratch(files.sparkSession, "licenses") as scratch:
        terms = scratch.table(_template_terms(templates))
        notices = scratch.table(
            _extract_notices(files, _select_prefilter_words(terms, files), cue_pattern)
        )
        distinct_notices = notices.select("notice", "text", "declared").distinct()
        file_licenses = _resolve_file_licenses(
            notices,
            scratch.table(match_notices(distinct_notices, terms, min_cosine, scratch)),
        )
        directory = array_join(
            array_prepend(_directory_parts(col("path")), ""), "/"
        ).alias("directory")
        files = scratch.table(
            files.select("doc_id", "path", directory).join(
                file_licenses, "doc_id", "left"
            )
        )

        has_notice = isnotnull("own")
        match = coalesce("own", "above.own")
        resolved = (
            HotKeys(files, ["directory"], "doc_id")
            .join(files, _resolve_inherited_licenses(files, scratch), "left")
            .select(
                "doc_id",
                "path",
                coalesce(match.license, lit(UNKNOWN_LICENSE)).alias("license"),
                match.family.alias("family"),
                when(has_notice, "notice")
                .when(isnotnull("above"), "inherited")
                .otherwise("none")
                .alias("origin"),
                when(has_notice, col("path"))
                .otherwise(col("above.path"))
                .alias("source_path"),
                match.cosine.alias("cosine"),
            )
        )
        return scratch.result(resolved)
