"""Secret scanning that classifies candidates by how widely they occur in the corpus.

A real credential has a single owner, even if it has leaked into many of that owner's repositories.
A key found under many owners was copied from documentation. Candidates are therefore hashed, and
the distinct repositories and owners per hash are counted across the corpus.

Document text is read once and never shuffled, and only hashes of the secrets are stored. No Python
code runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
)

from aeromart.llm.corpus import document_id, document_text
from aeromart.llm.expressions import let
from aeromart.llm.spans import Detector, drop_overlapping_spans, sort_by_start, span
from aeromart.operators.joins import join_counted
from aeromart.sources.scratch import materialize

CREDENTIAL = "credential"
EXAMPLE = "example"
UNCERTAIN = "uncertain"

_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([\w+/.=-]++)"""
)
_UUID_PATTERN = r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$"
# 30 base64-encoded bytes (the format of cloud access secrets), or any long run of word characters.
_OPAQUE_TOKEN_PATTERN = (
    r"(?<![\w-])(?:(?<![+/.])[A-Za-z0-9+/]{40}(?![\w+/-])|[\w-]{24,}+)"
)
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|placeholder|changeme|redacted|your|xxxx"
)


def _extract_assigned_value(assignment: Column) -> Column:
    return regexp_extract(assignment, _ASSIGNMENT_PATTERN, 1)


def _entropy(value: Column) -> Column:
    """Return the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(value, character)) / length(value)
        return let(probability, lambda p: acc - p * log2(p))

    return aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy_term)


def _looks_random(value: Column) -> Column:
    """Check for interleaved digits and letters and high entropy, excluding names, slugs and UUIDs."""
    digit_letter_pairs = regexp_count(value, lit("[0-9][A-Za-z]"))
    is_interleaved = digit_letter_pairs >= when(value.rlike("[A-Z]"), 2).otherwise(4)
    return is_interleaved & ~value.rlike(_UUID_PATTERN) & (_entropy(value) >= 3.5)


ASSIGNMENT_DETECTOR = Detector(
    "assign",
    _ASSIGNMENT_PATTERN,
    lambda match: length(_extract_assigned_value(match)) >= 8,
)
KNOWN_FORMAT_DETECTORS = (
    ASSIGNMENT_DETECTOR,
    Detector("access", "AKIA[A-Z0-9]{12,}+", clue="AKIA"),
    Detector("hex", "[0-9a-f]{32,}+"),
)
HIGH_ENTROPY_DETECTOR = Detector("opaque", _OPAQUE_TOKEN_PATTERN, _looks_random)


@dataclass(frozen=True)
class OwnershipConfig:
    """Thresholds for classifying a secret as a copied example or a live credential.

    A secret is an example if it has at least ``example_owners`` owners, or at least two owners and
    ``example_repositories`` repositories. It looks live if it has at least ``min_entropy`` bits per
    character and contains no placeholder word such as "example".
    """

    example_owners: int = 3
    example_repositories: int = 10
    min_entropy: float = 2.5

    def looks_live(self, secret: Column) -> Column:
        return ~secret.rlike(_PLACEHOLDER_PATTERN) & (
            _entropy(secret) >= self.min_entropy
        )

    def verdict(
        self, n_owners: Column, n_repositories: Column, looks_live: Column
    ) -> Column:
        is_widespread = (n_owners > 1) & (n_repositories >= self.example_repositories)
        return (
            when((n_owners >= self.example_owners) | is_widespread, EXAMPLE)
            .when((n_owners == 1) & looks_live, CREDENTIAL)
            .otherwise(UNCERTAIN)
        )


def scan_for_secrets(
    docs: DataFrame,
    owner_col: str | None = None,
    repository_col: str = "doc_id",
    config: OwnershipConfig = OwnershipConfig(),
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row, with findings sorted by start offset.

    A finding is a span with its ``verdict``, ``secret_sha256``, and the counts of ``owners`` and
    ``repositories`` for that secret. Assignment spans include the key name. Known formats are
    always reported; other high-entropy strings are reported only if classified as credentials.

    Null counts as a distinct value in ``owner_col`` and ``repository_col``. The owner column
    defaults to ``source``; if that is missing, all documents share one owner. Null or empty text
    has no findings. Null ids are preserved, and duplicate rows are preserved without affecting the
    counts. Other columns are ignored, and empty input produces empty output.
    """
    has_owner_col = owner_col is not None or "source" in docs.columns
    owner_name = col(owner_col or "source") if has_owner_col else lit(None)
    scanned = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            document_id(),
            owner_name.cast("string").alias("owner"),
            col(repository_col).cast("string").alias("repository"),
            _find_candidate_spans(document_text(), config).alias("candidates"),
        )
    )
    occurrences = scanned.select(
        "*", posexplode("candidates").alias("place", "candidate")
    ).select("row", "doc_id", "owner", "repository", "place", "candidate.*")
    secret_counts = materialize(_count_owners_and_repositories(occurrences))
    with_counts = join_counted(
        occurrences, secret_counts, "secret_sha256", count="sightings", spread_by="row"
    )

    verdict = config.verdict(col("owners"), col("repositories"), col("looks_live"))
    extra_fields = [
        verdict.alias("verdict"),
        *map(col, ["secret_sha256", "owners", "repositories"]),
    ]
    finding = span(col("kind"), col("start"), col("end"), *extra_fields)
    should_report = (col("kind") != HIGH_ENTROPY_DETECTOR.kind) | (
        verdict == CREDENTIAL
    )
    findings = collect_list(
        when(should_report, struct("place", finding.alias("finding")))
    )
    docs_with_candidates = with_counts.groupBy("row", "doc_id").agg(
        sort_array(findings)["finding"].alias("findings")
    )
    clean_docs = scanned.where(size("candidates") == 0).select(
        "doc_id", array().alias("findings")
    )
    return docs_with_candidates.drop("row").union(clean_docs)


def known_secret_spans(text: Column) -> Column:
    """Return the spans matching known secret formats, which are reported regardless of ownership."""
    return concat(*[detector.spans(text) for detector in KNOWN_FORMAT_DETECTORS])


def _find_candidate_spans(text: Column, config: OwnershipConfig) -> Column:
    def detect_spans(detector: Detector) -> Column:
        def extract_secret(match: Column) -> Column:
            return (
                _extract_assigned_value(match)
                if detector is ASSIGNMENT_DETECTOR
                else match
            )

        return detector.spans(
            text,
            secret_sha256=lambda match: sha2(extract_secret(match), 256),
            looks_live=lambda match: let(extract_secret(match), config.looks_live),
        )

    def add_high_entropy_spans(known_spans: Column) -> Column:
        return sort_by_start(
            concat(
                known_spans,
                drop_overlapping_spans(
                    detect_spans(HIGH_ENTROPY_DETECTOR), known_spans
                ),
            )
        )

    return let(
        concat(*map(detect_spans, KNOWN_FORMAT_DETECTORS)), add_high_entropy_spans
    )


def _count_owners_and_repositories(occurrences: DataFrame) -> DataFrame:
    """Aggregate in three stages so no task holds every owner and repository of a hot key."""
    return (
        occurrences.groupBy("secret_sha256", "owner", "repository")
        .agg(count("*").alias("sightings"))
        .groupBy("secret_sha256", "owner")
        .agg(F.sum("sightings").alias("sightings"), count("*").alias("repositories"))
        .groupBy("secret_sha256")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.sum("repositories").alias("repositories"),
            count("*").alias("owners"),
        )
    )
