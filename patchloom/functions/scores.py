"""Severity ratings and CVSS 3.1 base score calculation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    create_map,
    floor,
    least,
    lit,
    substring,
    when,
)

# Valid base score range and the lower bound of each severity rating.
MIN_SCORE = 0.0
MAX_SCORE = 10.0
CRITICAL_THRESHOLD = 9.0
HIGH_THRESHOLD = 7.0
MEDIUM_THRESHOLD = 4.0
SEVERITIES = ("critical", "high", "medium", "low", "unscored")

# Base metrics and their weights, as defined in the CVSS 3.1 specification.
VECTOR_LAYOUT = "CVSS:3.1/AV:x/AC:x/PR:x/UI:x/S:x/C:x/I:x/A:x"
VECTOR_PATTERN = r"\ACVSS:3\.1/AV:[NALP]/AC:[LH]/PR:[NLH]/UI:[NR]/S:[UC]/C:[HLN]/I:[HLN]/A:[HLN](/|\z)"
ATTACK_VECTOR = {"N": 0.85, "A": 0.62, "L": 0.55, "P": 0.2}
ATTACK_COMPLEXITY = {"L": 0.77, "H": 0.44}
PRIVILEGES = {"N": 0.85, "L": 0.62, "H": 0.27}
PRIVILEGES_IF_SCOPE_CHANGED = {"N": 0.85, "L": 0.68, "H": 0.5}
USER_INTERACTION = {"N": 0.85, "R": 0.62}
IMPACT = {"H": 0.56, "L": 0.22, "N": 0.0}


def is_on_scale(score: Column) -> Column:
    """Check whether a score is between 0 and 10 inclusive. Returns null for a null score."""
    return score.between(MIN_SCORE, MAX_SCORE)


def max_valid_score(scores: Column) -> Column:
    """Return the highest score between 0 and 10 in an array, or null if there is none."""
    return array_max(F.filter(scores, is_on_scale))


def severity(score: Column) -> Column:
    """Map a score to its severity rating, one of :data:`SEVERITIES`."""
    return (
        when(score >= CRITICAL_THRESHOLD, "critical")
        .when(score >= HIGH_THRESHOLD, "high")
        .when(score >= MEDIUM_THRESHOLD, "medium")
        .when(score.isNotNull(), "low")
        .otherwise("unscored")
    )


def vector_score(vector: Column) -> Column:
    """Compute the base score of a CVSS 3.1 vector, or null if the vector is null or malformed."""

    def get_metric(metric: str) -> Column:
        prefix = f"/{metric}:"
        return substring(vector, VECTOR_LAYOUT.index(prefix) + len(prefix) + 1, 1)

    def weight(metric: str, weights: dict[str, float]) -> Column:
        return create_map(*(lit(item) for pair in weights.items() for item in pair))[
            get_metric(metric)
        ]

    scope_changed = get_metric("S") == "C"
    iss = 1 - (1 - weight("C", IMPACT)) * (1 - weight("I", IMPACT)) * (
        1 - weight("A", IMPACT)
    )
    impact = when(
        scope_changed, 7.52 * (iss - 0.029) - 3.25 * F.pow(iss - 0.02, 15)
    ).otherwise(6.42 * iss)
    privileges = when(
        scope_changed, weight("PR", PRIVILEGES_IF_SCOPE_CHANGED)
    ).otherwise(weight("PR", PRIVILEGES))
    attack_factor = 8.22 * weight("AV", ATTACK_VECTOR) * weight("AC", ATTACK_COMPLEXITY)
    exploitability = attack_factor * privileges * weight("UI", USER_INTERACTION)
    raw_score = least(
        (impact + exploitability) * when(scope_changed, 1.08).otherwise(1.0),
        lit(MAX_SCORE),
    )
    # Round to five decimals first so that floating-point error cannot push the score up to the next tenth.
    score = ceil(floor(raw_score * 100_000 + 0.5) / 10_000) / 10
    return when(vector.rlike(VECTOR_PATTERN), when(impact > 0, score).otherwise(0.0))
