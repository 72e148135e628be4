"""Join item listings to reviews. An item may have zero, one or many listings."""

from pyspark.sql import DataFrame

from reviewmart.operators.checkpoints import Measured, checkpoint_with_stats
from reviewmart.operators.frames import aggregate, with_expressions, require_columns
from reviewmart.operators.joins import fits_broadcast, lookup_join
from reviewmart.operators.numbering import with_row_index

LISTING_COLUMNS = ("main_category", "average_rating", "rating_number")

# The label used to encode a null main_category.
UNKNOWN_CATEGORY = "Unknown"

_CATEGORY_LABEL = f"coalesce(main_category, '{UNKNOWN_CATEGORY}')"
_LISTINGS_PER_SLICE = 1_000


def with_metadata(
    reviews: DataFrame, metadata: DataFrame, items: Measured | None = None
) -> DataFrame:
    """Return one row per review and matching listing; an unmatched review gets one row with null listing columns.

    Adds the listing columns, ``category_encoded`` (the index of ``main_category`` among those in the
    result) and ``listing_no``, which distinguishes the rows of one review. Pass the reviews' distinct
    ``parent_asin`` values as ``items`` to avoid recomputing them.
    """
    require_columns(metadata, ["parent_asin", *LISTING_COLUMNS])
    if conflicting_columns := [
        name for name in LISTING_COLUMNS if name in reviews.columns
    ]:
        raise ValueError(
            f"The reviews already have metadata columns: {', '.join(conflicting_columns)}"
        )
    listings = _prepare_listings(
        items or checkpoint_with_stats(reviews.select("parent_asin").distinct()),
        metadata,
    )
    if fits_broadcast(listings):
        return lookup_join(reviews, listings, ["parent_asin"], "inner", null_safe=True)
    return _join_in_slices(reviews, listings)


def metadata_coverage(reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count the reviews per category that :func:`with_metadata` would leave unmatched or duplicate.

    Both sides are pre-aggregated per item to avoid join fan-out.
    """
    review_counts_df = aggregate(reviews, ["category", "parent_asin"], n="count(*)")
    listing_counts_df = aggregate(metadata, ["parent_asin"], matches="count(*)")
    return aggregate(
        review_counts_df.join(listing_counts_df, "parent_asin", "left"),
        ["category"],
        total_reviews="sum(n)",
        unmatched_reviews="sum(IF(matches IS NULL, n, 0))",
        multiplied_reviews="sum(IF(matches > 1, n, 0))",
        unmatched_items="count_if(matches IS NULL AND parent_asin IS NOT NULL)",
        joined_rows="sum(n * coalesce(matches, 1))",
    )


def _prepare_listings(items: Measured, metadata: DataFrame) -> Measured:
    """Return the indexed, label-encoded listings for ``items``, with a null placeholder for each unmatched item."""
    item_keys = items.select("parent_asin")
    matched_df = lookup_join(
        metadata.select("parent_asin", *LISTING_COLUMNS),
        item_keys,
        ["parent_asin"],
        "semi",
    )
    unmatched_df = item_keys.frame.join(
        metadata.select("parent_asin").distinct(), "parent_asin", "anti"
    )
    listings_df = checkpoint_with_stats(
        with_expressions(
            matched_df.unionByName(unmatched_df, allowMissingColumns=True),
            label=_CATEGORY_LABEL,
        )
    ).frame
    category_codes = with_row_index(
        listings_df.select("label").distinct(), ["label"], "category_encoded"
    )
    encoded_df = lookup_join(listings_df, category_codes, ["label"], "inner").drop(
        "label"
    )
    return with_row_index(encoded_df, ["parent_asin", *LISTING_COLUMNS], "listing_no")


def _join_in_slices(reviews: DataFrame, listings: Measured) -> DataFrame:
    """Run a shuffle join, splitting each skewed item's listings into slices and replicating its reviews to each."""
    slice_counts_df = aggregate(
        listings.frame,
        ["parent_asin"],
        _slices=f"int(ceil(count(*) / {_LISTINGS_PER_SLICE}))",
    )
    skewed_items = checkpoint_with_stats(slice_counts_df.filter("_slices > 1"))
    if not skewed_items.rows:
        return lookup_join(reviews, listings, ["parent_asin"], "inner", null_safe=True)

    def add_slice(df: DataFrame, slice_sql: str) -> DataFrame:
        return with_expressions(
            lookup_join(df, skewed_items, ["parent_asin"]), _slice=slice_sql
        ).drop("_slices")

    replicated_reviews_df = add_slice(
        reviews, "explode(sequence(0, coalesce(_slices, 1) - 1))"
    )
    sliced_listings = checkpoint_with_stats(
        add_slice(listings.frame, "int(listing_no % coalesce(_slices, 1))")
    )
    return lookup_join(
        replicated_reviews_df,
        sliced_listings,
        ["parent_asin", "_slice"],
        "inner",
        null_safe=True,
    ).drop("_slice")
