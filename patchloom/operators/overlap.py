"""Set similarity self-join that avoids comparing every pair of sets with a common element."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from patchloom.operators.ordered import with_running_total
from patchloom.sources.scratch import materialize

# Sets that contain an element are joined in blocks of about this size, to spread frequent elements across tasks.
SETS_PER_BLOCK = 1000


def _rank_elements_by_frequency(members: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Rank each set's shared elements by descending frequency.

    Adds the element frequency ``holders``, the set ``size`` and the 0-based rank ``commoner``. Ranking is
    range-partitioned, so a large set is not processed in a single task.
    """
    frequencies = materialize(
        members.groupBy(*scope, "element")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    sizes = materialize(members.groupBy(*scope, "set_id").agg(count("*").alias("size")))
    shared = members.join(frequencies.hint("merge"), [*scope, "element"]).withColumn(
        "rarity", -col("holders")
    )
    ranked = with_running_total(
        shared, [*scope, "set_id"], ["rarity", "element"], "holders"
    )
    with_sizes = ranked.join(sizes, [*scope, "set_id"])
    return with_sizes.selectExpr(
        *scope, "set_id", "element", "holders", "size", "int(position) - 1 AS commoner"
    )


def _build_join_side(
    prefixes: DataFrame,
    scope: Sequence[str],
    side: str,
    other_side: str,
    block_sets: int,
) -> DataFrame:
    """Build one side of the salted self-join: hash each row to a block and replicate it to every opposite block."""
    num_blocks = f"ceil(holders / {block_sets})"
    return prefixes.selectExpr(
        *scope,
        "element",
        f"set_id AS set_{side}",
        f"size AS size_{side}",
        f"commoner AS commoner_{side}",
        f"pmod(xxhash64(set_id), {num_blocks}) AS block_{side}",
        f"explode(sequence(0L, {num_blocks} - 1)) AS block_{other_side}",
    )


def find_overlapping_sets(
    members: DataFrame,
    least_shared: int = 1,
    least_similarity: Fraction = Fraction(0),
    least_containment: Fraction = Fraction(0),
    least_size: int = 1,
    scope: Sequence[str] = (),
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Find all pairs of sets within a ``scope`` that meet the minimum overlap, Jaccard similarity, containment and size.

    ``members`` must contain distinct ``set_id`` and ``element`` rows, and is scanned three times. The result has
    ``set_a`` < ``set_b``, their sizes ``size_a`` and ``size_b``, and the exact intersection size ``shared``. The
    containment threshold is a fraction of the smaller set, rounded down to a whole number of elements.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008). Sets that share k elements still share one
    after each drops its k - 1 most frequent, so the elements with the highest join fan-out generate no candidates.
    Candidate pairs are verified by looking up only the elements after their last prefix match. There are no false
    negatives.
    """
    numerator, denominator = least_similarity.as_integer_ratio()
    overlap_lower_bound = (
        f"greatest({least_shared}, ceil(size * {numerator} / {denominator}))"
    )
    pair_cols = [*scope, "set_a", "set_b", "size_a", "size_b"]

    def build_min_overlap_sql(smaller_size: str, larger_size: str) -> str:
        min_contained = f"bigint({smaller_size}) * {least_containment.numerator} div {least_containment.denominator}"
        return f"greatest({least_shared}, {min_contained}, ceil(({smaller_size} + {larger_size}) * {numerator} / {denominator + numerator}))"

    # Side a is the smaller set until the final projection, which lets it use a shorter prefix than side b.
    min_overlap = build_min_overlap_sql("size_a", "size_b")
    ranked = materialize(
        _rank_elements_by_frequency(members, scope).filter(f"size >= {least_size}")
    )
    prefixes_a = ranked.filter(
        f"commoner >= {build_min_overlap_sql('size', 'size')} - 1"
    )
    prefixes_b = ranked.filter(f"commoner >= {overlap_lower_bound} - 1")
    candidates = (
        _build_join_side(prefixes_a, scope, "a", "b", block_sets)
        .join(
            _build_join_side(prefixes_b, scope, "b", "a", block_sets).hint("merge"),
            [*scope, "element", "block_a", "block_b"],
        )
        .filter("size_a < size_b OR size_a = size_b AND set_a < set_b")
        .groupBy(*pair_cols)
        .agg(
            count("*").alias("met"),
            F.min("commoner_a").alias("rest_a"),
            F.min("commoner_b").alias("rest_b"),
        )
        .filter(f"met + least(rest_a, rest_b) >= {min_overlap}")
    )
    lookups = candidates.selectExpr(
        *pair_cols,
        "met",
        "if(rest_a <= rest_b, set_a, set_b) AS set_id",
        "if(rest_a <= rest_b, set_b, set_a) AS partner",
        "explode_outer(slice(sequence(0, least(rest_a, rest_b)), 1, least(rest_a, rest_b))) AS commoner",
    )
    set_elements = ranked.select(*scope, "set_id", "commoner", "element")
    partner_elements = ranked.selectExpr(
        *scope, "set_id AS partner", "element", "true AS found"
    )
    return (
        lookups.join(set_elements.hint("merge"), [*scope, "set_id", "commoner"], "left")
        .join(partner_elements.hint("merge"), [*scope, "partner", "element"], "left")
        .groupBy(*pair_cols)
        .agg(expr("max(met) + count(found) AS shared"))
        .filter(f"shared >= {min_overlap}")
        .selectExpr(
            *scope,
            "least(set_a, set_b) AS set_a",
            "greatest(set_a, set_b) AS set_b",
            "if(set_a < set_b, size_a, size_b) AS size_a",
            "if(set_a < set_b, size_b, size_a) AS size_b",
            "shared",
        )
    )
