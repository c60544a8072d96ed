"""Detect credentials, and distinguish live ones from examples by their number of distinct owners.

A key from a tutorial appears in many repositories across many owners, whereas a leaked key is confined to one
owner, however often it is repeated. Candidates are therefore hashed, and distinct repositories and owners are
counted per hash over the whole corpus. Only offsets and hashes are shuffled or stored, never the secrets.

Only built-in Spark SQL functions are used; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    join_documents,
    unique_column_name,
)
from tierwise.llm.skew import join_salted
from tierwise.llm.spans import merge_spans, bind_once, replace_spans
from tierwise.runtime import MAX_BROADCAST_ROWS, materialize

MASK = "<SECRET>"
CONTEXT_CHARACTERS = 32


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for one kind of secret. Capture ``group`` holds the secret and must end where the match ends.

    Matches are leftmost and non-overlapping; those with a secret under ``min_length`` characters are then dropped.
    Matches of a ``base`` rule are always reported, and others only if classified as live. A match is a false
    positive if the ``lookalike`` pattern is found in the match prefixed by up to ``CONTEXT_CHARACTERS`` of context.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    base: bool = False
    lookalike: str | None = None


_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_CODE_REFERENCE_PATTERN = r"(\x20=\x20+[A-Za-z_]++|=(self|this|os))(\.[A-Za-z_]++)++\z"
_DIGEST_CONTEXT_PATTERN = r"(?is)\A(?!.*(key|token|secret|passw)).*\b(commits?|revision|sha\d*|md5|hash|checksum|digest)\b"

RULES = (
    SecretRule(
        "assign",
        _ASSIGNMENT_PATTERN + "([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        base=True,
        lookalike=_CODE_REFERENCE_PATTERN,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", base=True),
    SecretRule("hex", r"[0-9a-f]{24,}", base=True, lookalike=_DIGEST_CONTEXT_PATTERN),
    SecretRule(
        "symbols",
        _ASSIGNMENT_PATTERN
        + r"""(?![$%][{(A-Z_]++[})\s])([\w+/.=-]*+[!#$%&*?@^~][^\s"']*+)""",
        group=2,
        min_length=6,
    ),
    SecretRule(
        "vendor",
        r"(?<!\w)(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("bearer", r"Bearer\x20+([\w.~+/=-]{20,})", group=1),
    SecretRule("url", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{39,}[A-Za-z0-9+/=])",
        group=1,
    ),
)

# Documentation placeholders: values made up only of these words and digits, or ending in EXAMPLE.
_PLACEHOLDER_WORDS = "example|sample|change|placeholder|dummy|your|my|me|here|api|key|token|password|passwd|secret|x++|0++"
PLACEHOLDER_PATTERN = (
    rf"\A(?i:({_PLACEHOLDER_WORDS})[_.-]?)++\d{{0,3}}\z|EXAMPLE(KEY)?\z"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """SQL expressions for a document's owner and repository, and thresholds for classifying a value as an example.

    By default each source is an owner and each distinct text a repository, so that mirrors of one leaked file are
    not misclassified as an example. All null owners count as one, as do null repositories.
    """

    owner: str = "source"
    repository: str = "text"
    example_owners: int = 5
    example_repositories: int = 10


def find_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Return one row per finding, deduplicated across rows with the same id and text. Null text has no findings.

    The columns are ``DOCUMENT_KEY``, ``rule`` (its index in ``rules``), ``kind``, ``is_base``, the code point offsets
    ``start`` and ``end`` (of the match) and ``secret_start``, ``secret_sha256``, its ``n_owners`` and
    ``n_repositories``, and a ``verdict``: ``placeholder``, ``lookalike`` (a digest or code identifier), ``example``
    (widely copied), ``owned`` (one owner or one repository) or ``shared`` (a few). ``is_live`` is true for the last two.
    Texts are never truncated, and empty input gives empty output.
    """
    matches = materialize(_find_matches(docs, ownership, rules))
    candidates = matches.filter(F.col("secret_sha256").isNotNull())
    ownership_counts = candidates.groupBy("secret_sha256").agg(
        F.count_distinct("owner").alias("n_owners"),
        F.count_distinct("repository").alias("n_repositories"),
    )

    cumulative_window = Window.partitionBy(*DOCUMENT_KEY, "rule").orderBy("number")
    with_offsets = (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window))
    )
    with_offsets = with_offsets.filter(F.col("secret_sha256").isNotNull())
    with_counts = join_salted(
        with_offsets,
        ownership_counts,
        ["secret_sha256"],
        [*DOCUMENT_KEY, "end"],
        count_in=candidates,
    )

    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    verdict = (
        F.when(F.col("is_placeholder"), "placeholder")
        .when(F.col("is_lookalike"), "lookalike")
        .when(
            (n_owners >= ownership.example_owners)
            & (n_repositories >= ownership.example_repositories),
            "example",
        )
        .when((n_owners == 1) | (n_repositories == 1), "owned")
        .otherwise("shared")
    )
    return with_counts.select(
        *DOCUMENT_KEY,
        "rule",
        F.lit([rule.kind for rule in rules])[F.col("rule")].alias("kind"),
        F.lit([rule.base for rule in rules])[F.col("rule")].alias("is_base"),
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        (F.col("end") - F.col("secret_length")).alias("secret_start"),
        "secret_sha256",
        "n_owners",
        "n_repositories",
        verdict.alias("verdict"),
        verdict.isin("owned", "shared").alias("is_live"),
    ).filter("is_base OR is_live")


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    rules: Sequence[SecretRule] = RULES,
    mask: str = MASK,
) -> DataFrame:
    """Mask live secrets in ``text``, preserving all rows and columns. Examples, placeholders and nulls are unchanged."""
    span = F.struct(F.col("secret_start").alias("start"), "end").alias("span")
    live_secrets = materialize(
        find_secrets(docs, ownership, rules)
        .filter("is_live")
        .select(*DOCUMENT_KEY, span)
    )
    spans_col = unique_column_name(docs, "spans")
    spans = live_secrets.groupBy(*DOCUMENT_KEY).agg(
        merge_spans(F.collect_list("span")).alias(spans_col)
    )
    docs_with_spans = join_documents(
        docs,
        F.broadcast(spans) if live_secrets.count() <= MAX_BROADCAST_ROWS else spans,
        "left",
    )
    masked_text = F.when(
        F.col(spans_col).isNotNull(),
        replace_spans(F.col("text"), F.col(spans_col), mask),
    )
    return docs_with_spans.withColumn(
        "text", masked_text.otherwise(F.col("text"))
    ).drop(spans_col)


def _find_matches(
    docs: DataFrame, ownership: OwnershipConfig, rules: Sequence[SecretRule]
) -> DataFrame:
    """Match all rules in one scan. Matches below ``min_length`` get a null hash but are kept to compute offsets."""
    return (
        docs.select(
            *document_key_columns(),
            F.xxhash64(F.expr(ownership.owner)).alias("owner"),
            F.xxhash64(F.expr(ownership.repository)).alias("repository"),
            F.flatten(
                F.array_compact(
                    F.array(*map(_extract_rule_matches, range(len(rules)), rules))
                )
            ).alias("matches"),
        )
        .select(*DOCUMENT_KEY, "owner", "repository", F.inline_outer("matches"))
        .filter(F.col("rule").isNotNull())
    )


def _extract_rule_matches(place: int, rule: SecretRule) -> Column:
    """Return the rule's matches in ``text``, or null if there are none.

    Spark does not expose match offsets, so they are derived from the gaps left by splitting on the pattern.
    ``advance`` is the distance from the end of the previous match, so its running sum is each match's end offset.
    """
    pattern = F.lit(rule.pattern)

    def build_match_struct(match: Column, index: Column) -> Column:
        match_with_context = F.concat(
            F.right(match.gap, F.lit(CONTEXT_CHARACTERS)), match.whole
        )
        return F.struct(
            F.lit(place).alias("rule"),
            index.alias("number"),
            (F.length(match.gap) + F.length(match.whole)).alias("advance"),
            F.length(match.whole).alias("length"),
            F.length(match.secret).alias("secret_length"),
            F.when(
                F.length(match.secret) >= rule.min_length, F.sha2(match.secret, 256)
            ).alias("secret_sha256"),
            match.secret.rlike(PLACEHOLDER_PATTERN).alias("is_placeholder"),
            (
                match_with_context.rlike(rule.lookalike)
                if rule.lookalike
                else F.lit(False)
            ).alias("is_lookalike"),
        )

    def build_match_array(full_matches: Column) -> Column:
        gaps = F.slice(F.split("text", rule.pattern), 1, F.size(full_matches))
        zipped = F.arrays_zip(
            gaps, full_matches, F.regexp_extract_all("text", pattern, rule.group)
        )
        match_parts = zipped.cast(
            "array<struct<gap: string, whole: string, secret: string>>"
        )
        return F.when(
            F.size(full_matches) > 0, F.transform(match_parts, build_match_struct)
        )

    return bind_once(F.regexp_extract_all("text", pattern, 0), build_match_array)
