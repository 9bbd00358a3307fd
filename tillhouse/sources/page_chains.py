"""Follow the order source's pagination links to find loadable pages and complete feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.chains import traverse_chains
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.json_shapes import PAGE_SCHEMA, with_parsed_json
from tillhouse.storage.scratch import materialize

FIRST_PAGE = 1

_PAGE_TO_LINK_COLUMNS = {"feed_id": "chain", "page": "node", "next_page": "next"}
_LINK_TO_PAGE_COLUMNS = {link: page for page, link in _PAGE_TO_LINK_COLUMNS.items()}


def parse_pages(order_pages: DataFrame, schema: StructType = PAGE_SCHEMA) -> DataFrame:
    """Parse ``body`` into ``page``, ``next_page`` and ``data``. A null ``page`` means unreadable."""
    return with_parsed_json(order_pages, "body", schema, "_page").select(
        *order_pages.columns, "_page.*"
    )


class PageChains:
    """Traverse each feed from its first page, keeping the earliest fetch of each page number.

    Each page is parsed once. ``payload`` holds the column expressions over ``data`` or ``body``
    that the caller needs, which are materialized with the links. Traversal reads only the links.
    """

    def __init__(
        self, order_pages: DataFrame, *payload: Column, shape: StructType = PAGE_SCHEMA
    ):
        link_columns = ("page_id", "feed_id", "page", "next_page", "order_count")
        order_count = F.zeroifnull(F.array_size("data"))
        parsed_df = parse_pages(order_pages, shape).withColumn(
            "order_count", order_count
        )
        self.pages = materialize(
            parsed_df.select(*link_columns, "file_name", *payload), "pages"
        )

        valid_df = self.pages.select(*link_columns).filter(F.isnotnull("page"))
        self._standing = deduplicate_by_key(
            valid_df, ["feed_id", "page"], [F.asc("page_id")]
        )
        traversed_df = traverse_chains(
            self._standing.withColumnsRenamed(_PAGE_TO_LINK_COLUMNS), FIRST_PAGE
        )
        self._reached = materialize(
            traversed_df.withColumnsRenamed(_LINK_TO_PAGE_COLUMNS), "reached-pages"
        )

    def roles(self) -> DataFrame:
        """Classify each page as 'unreadable', 'repeat', 'unreached' or 'reached' (with its ``hop``)."""
        role = (
            F.when(F.isnull("page"), "unreadable")
            .when(F.isnull("stands"), "repeat")
            .when(F.isnull("hop"), "unreached")
            .otherwise("reached")
        )
        deduplicated_df = self._standing.select("page_id", F.lit(True).alias("stands"))
        return (
            self.pages.join(deduplicated_df, "page_id", "left")
            .join(self._reached.select("page_id", "hop"), "page_id", "left")
            .select("page_id", "feed_id", "page", role.alias("page_role"), "hop")
        )

    def audit(self) -> DataFrame:
        """Report each feed's last page and outcome: 'complete', 'cycle', 'dangling' or 'no_first_page'."""
        # Scalar columns keep this a hash aggregate; aggregating the last page as a struct would not.
        feed_stats_df = self._reached.groupBy("feed_id").agg(
            F.max_by("page", "hop").alias("last_page"),
            F.max_by("next_page", "hop").alias("bad_link"),
            F.max_by("next_exists", "hop").alias("loops"),
            F.count("*").alias("pages"),
            F.sum("order_count").alias("orders"),
        )
        outcome = (
            F.when(F.isnull("last_page"), "no_first_page")
            .when(F.isnull("bad_link"), "complete")
            .when(F.col("loops"), "cycle")
            .otherwise("dangling")
        )
        return (
            self.pages.groupBy("feed_id")
            .agg(F.count("*").alias("fetched"))
            .join(feed_stats_df, "feed_id", "left")
            .select(
                "feed_id",
                outcome.alias("outcome"),
                "last_page",
                "bad_link",
                F.zeroifnull("pages").alias("pages_reached"),
                (F.col("fetched") - F.zeroifnull("pages")).alias("pages_ignored"),
                F.zeroifnull("orders").alias("orders_reached"),
            )
        )

    def loadable_pages(self) -> DataFrame:
        """Return the reachable pages of complete feeds, with their payload."""
        loadable_df = join_lookup(
            self._reached, self._complete_feeds(), ["feed_id"], "inner"
        )
        return self.pages.join(loadable_df.select("page_id"), "page_id", "left_semi")

    def skipped_pages(self) -> DataFrame:
        """Return the ``page_id`` and ``page_reason`` of each readable page that isn't loadable."""
        reason = (
            F.when(F.isnull("complete"), "broken_feed")
            .when(F.col("page_role") == "repeat", "repeat_page")
            .when(F.col("page_role") == "unreached", "unreached_page")
        )
        return (
            join_lookup(
                self.roles().filter(F.isnotnull("page")),
                self._complete_feeds(),
                ["feed_id"],
            )
            .select("page_id", reason.alias("page_reason"))
            .filter(F.isnotnull("page_reason"))
        )

    def _complete_feeds(self) -> DataFrame:
        last_pages_df = self._reached.filter(F.isnull("next_page"))
        return last_pages_df.select("feed_id", F.lit(True).alias("complete"))
