"""Detect keys, tokens and passwords in documents using only Spark SQL.

A high-recall regex extracts candidates: assigned values and long runs of characters typical of
keys. Most are false positives such as hashes, identifiers, placeholders or long words. A random
forest trained on manually labelled findings filters those out.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.corpus import bounded_sample, sanitise_text
from kerbside.llm.forest import Forest, fit_forest, with_constant
from kerbside.sources.workspace import checkpoint

CONTEXT_CHARS = 48

_ASSIGNMENT_PATTERN = r"""[=:][ \t]{0,3}["']?"""
# Match line-wrapped Base64 as one candidate, so its header provides context for the whole block.
_WRAPPED_LINES_PATTERN = (
    r"(?:(?<=[A-Za-z0-9+/]{60})\r?\n[A-Za-z0-9+/]++(?=={0,2}\r?\n))*+"
)
_CANDIDATE_PATTERN = (
    rf"""{_ASSIGNMENT_PATTERN}(?!//)[^\s"'`,;=][^\s"'`,;]{{5,}}(?<![.)])"""
    rf"|(?<![\w+/-])[\w+/-]{{16,}}+{_WRAPPED_LINES_PATTERN}"
)
_WORD_LENGTHS = range(3, 9)

# Keywords in a candidate's context or document path that make a secret more or less likely.
_CREDENTIAL_WORDS = "auth|bearer|credential|key|pass|pwd|secret|token"
_HARMLESS_WORDS = (
    "base64,|certificate|checksum|commit|digest|etag|hash|integrity|md5|public.?key|revision|sha|"
    "ssh-ed25519|ssh-rsa|uuid|version"
)
_PLACEHOLDER_WORDS = (
    "change.?me|dummy|example|fake|placeholder|redacted|sample|todo|xxxx|your"
)
_SETTINGS_PATHS = (
    r"\.env|\.ini|\.properties|\.ya?ml|conf|credential|deploy|secret|settings"
)
_SAMPLE_PATHS = r"\.lock|\.md|docs?/|example|fixture|mock|sample|test|vendor"


class SecretModel(NamedTuple):
    """A random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Sequence[str]


def common_words(documents: DataFrame, size: int = 20_000) -> list[str]:
    """Build a dictionary of the ``size`` most frequent words of three to eight letters (a-z)."""
    words = documents.select(
        F.explode(F.split(F.lower(sanitise_text()), "[^a-z]+")).alias("word")
    )
    by_word = words.filter(F.length("word").isin(*_WORD_LENGTHS)).groupBy("word")
    return [
        row.word for row in by_word.count().orderBy(F.desc("count"), "word").take(size)
    ]


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """Extract candidate secrets with their ``doc_id``, ``path``, ``start``, ``value`` and context.

    ``start`` is a zero-based character offset; ``before`` and ``after`` hold up to `CONTEXT_CHARS`
    characters. Add an ``is_secret`` column to use the rows as labelled findings. Null texts produce
    no candidates, null ids and paths are preserved, and candidates from duplicate rows are
    deduplicated.
    """
    text = sanitise_text()
    matches = F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0)
    # Split the text into (gap, match) pairs; the final gap has a null match.
    pairs = F.arrays_zip(
        F.split(text, _CANDIDATE_PATTERN).alias("gap"), matches.alias("match")
    )
    gap = F.col("piece.gap")
    match = F.col("piece.match")
    key_cols = ["doc_id", "path", "version"]
    exploded = (
        documents.filter(F.col("text").rlike(_CANDIDATE_PATTERN))
        .select(
            "doc_id",
            F.col(path).alias("path"),
            F.xxhash64("text").alias("version"),
            pairs.alias("pieces"),
        )
        .select(*key_cols, F.posexplode_outer("pieces").alias("number", "piece"))
        .select(
            *key_cols,
            "number",
            F.regexp_replace(match, f"^{_ASSIGNMENT_PATTERN}", "").alias("value"),
            F.length(F.concat(gap, match)).alias("width"),
            F.left(F.concat_ws("", gap, match), F.lit(CONTEXT_CHARS)).alias("head"),
            F.concat(F.right(gap, F.lit(CONTEXT_CHARS)), match).alias("tail"),
        )
        .distinct()
    )
    doc_window = Window.partitionBy(*key_cols).orderBy("number")
    value_with_context = F.concat_ws("", F.lag("tail").over(doc_window), "tail")
    left_context = F.left(
        value_with_context, F.length(value_with_context) - F.length("value")
    )
    return exploded.select(
        "doc_id",
        "path",
        (F.sum("width").over(doc_window) - F.length("value")).alias("start"),
        "value",
        F.right(left_context, F.lit(CONTEXT_CHARS)).alias("before"),
        F.lead("head").over(doc_window).alias("after"),
    ).filter(F.col("value").isNotNull())


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    *,
    sample_size: int = 10_000,
    num_trees: int = 25,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train a classifier for ``is_secret`` on labelled findings with the `find_candidates` schema.

    Training uses at most ``sample_size`` findings, sampled by hash. Findings with a missing label
    or value are ignored.
    """
    labelled = findings.select("path", "before", "value", "after", "is_secret")
    labelled = labelled.filter(F.col("is_secret").isNotNull() & (F.length("value") > 0))
    examples = bounded_sample(labelled, sample_size).select(
        _build_features(dictionary).alias("features"),
        F.col("is_secret").cast("double").alias("label"),
    )
    return SecretModel(
        fit_forest(checkpoint(examples), num_trees, max_depth, seed), dictionary
    )


def score_candidates(candidates: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``score`` column: the fraction of trees that classify the candidate as a secret."""
    # Wrap the features in a one-element array to evaluate them once, not per tree node or filter.
    scores = F.transform(
        F.array(_build_features(model.dictionary)), model.forest.share_of_votes
    )
    return candidates.withColumn("score", F.explode(scores))


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    *,
    path: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the ``doc_id``, ``path``, ``start``, ``length`` and ``score`` of each detected secret.

    Texts are scanned in full. ``preview`` shows at most the first quarter of a secret to avoid
    leaking it in the report. Nulls and duplicate rows are handled as in `find_candidates`. Other
    columns are ignored, and empty input returns no rows.
    """
    scored = score_candidates(find_candidates(documents, path), model)
    preview_length = F.least(F.lit(4), (F.length("value") / 4).cast("int"))
    return scored.filter(F.col("score") >= min_score).select(
        "doc_id",
        "path",
        "start",
        F.length("value").cast("bigint").alias("length"),
        F.concat(F.left(F.col("value"), preview_length), F.lit("...")).alias("preview"),
        "score",
    )


def _build_features(dictionary: Sequence[str]) -> Column:
    value = F.col("value")
    length = F.greatest(F.length("value"), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def is_preceded_by(keywords: str) -> Column:
        return F.col("before").rlike(rf"(?i)(?:{keywords})\w*\W*$")

    transitions = [
        match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        match_ratio("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        match_ratio("[a-z](?=[A-Z])"),
        match_ratio("(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])"),
        match_ratio(r"(.)(?=\1)"),
    ]
    char_ratios = [
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^a-zA-Z0-9]"),
    ]
    path_flags = [
        F.col("path").rlike(f"(?i){paths}")
        for paths in (_SETTINGS_PATHS, _SAMPLE_PATHS)
    ]
    context_flags = [
        is_preceded_by(_CREDENTIAL_WORDS),
        is_preceded_by(_HARMLESS_WORDS),
        F.col("before").rlike(f"{_ASSIGNMENT_PATTERN}$"),
        F.col("before").rlike(r"://\S*$"),  # inside a URL
        F.col("before").rlike(r"://[^\s/]*:$")
        & value.contains("@"),  # URL password component
        F.concat_ws(" ", "before", "after").rlike(f"(?i){_PLACEHOLDER_WORDS}"),
    ]
    lexical_features = [
        count_dictionary_chars(dictionary) / length,
        value.rlike(f"(?i){_PLACEHOLDER_WORDS}"),
        value.rlike(
            r"^[a-z_]+[.(\[][A-Za-z_]"
        ),  # attribute access, function call or subscript
    ]
    features = [
        length,
        *transitions,
        *char_ratios,
        *lexical_features,
        *path_flags,
        *context_flags,
    ]
    return F.array(
        *[F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    )


def count_dictionary_chars(dictionary: Sequence[str]) -> Column:
    """Count the characters of ``value`` that are covered by a dictionary word."""
    # A constant hash table avoids the query planning overhead of a long IN list.
    buckets = [[] for _ in range(len(dictionary) + 1)]
    for word in map(str.lower, dictionary):
        buckets[zlib.crc32(word.encode()) % len(buckets)].append(word)
    return with_constant(buckets, "array<array<string>>", _count_covered_chars)


def _count_covered_chars(buckets: Column) -> Column:
    def is_word(letters: Column) -> Column:
        return F.array_contains(
            buckets[(F.crc32(letters) % F.size(buckets)).cast("int")], letters
        )

    def update_coverage(acc: Column, lookahead: Column) -> Column:
        prefixes = [F.substring(lookahead, 1, size) for size in _WORD_LENGTHS]
        lengths = [F.when(is_word(prefix), F.length(prefix)) for prefix in prefixes]
        ahead = F.greatest(acc["ahead"] - 1, *lengths)
        covered = acc["covered"] + (acc["ahead"] > 0).cast("int")
        return F.struct(ahead.alias("ahead"), covered.alias("covered"))

    def add_run_coverage(total: Column, run: Column) -> Column:
        # Each step tracks how far matched words extend and counts the previous letter if covered.
        lookaheads = F.regexp_extract_all(
            run, F.lit(f"(?=(.{{0,{max(_WORD_LENGTHS)}}}))"), 1
        )
        initial_state = F.struct(F.lit(0).alias("ahead"), total.alias("covered"))
        return F.aggregate(lookaheads, initial_state, update_coverage)["covered"]

    # Each position in a run allocates its own string, so process long runs in chunks.
    runs = F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{1,256}"), 0)
    return F.aggregate(runs, F.lit(0), add_run_coverage)
