"""Column expressions for a bulletin's product tree, which nests branches, families and product leaves."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min

from patchloom.functions.lists import flatten_non_null


def families(name: Column | str | None = None) -> Column:
    """Return the families from all branches, optionally filtered by an exact match on ``name``."""
    all_families = flatten_non_null("producttree.Branch.Items")
    return (
        all_families
        if name is None
        else F.filter(all_families, lambda family: family["Name"] == name)
    )


def get_product_leaves(family: Column | str | None = None) -> Column:
    """Return the tree's product leaves, optionally filtered to one family."""
    return flatten_non_null(families(family)["Items"])


def lookup_product_name(product_id: Column) -> Column:
    """Return the product's lexicographically smallest name in the tree, or null if it has none."""
    return array_min(
        F.filter(get_product_leaves(), lambda leaf: leaf["ProductID"] == product_id)[
            "Value"
        ]
    )
