"""Named jobs: each reads the raw tables under ``data_dir`` and returns a DataFrame.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds one
``<table>.parquet`` per raw table. Jobs whose result is a table other jobs
build on (the cohort, the dashboard table, the pair tables, the ingested
logs) store it under the session's checkpoint folder and return the stored
rows. The plans themselves are in ``cartpath.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.config import CohortParams, PurchaseParams, ReportParams
from cartpath.operators.changes import changed_rows
from cartpath.plans import attribution, carts, cohorts, funnels, incremental, intent, purchases, reports, similar, views, visitors
from cartpath.plans import page_flow as flow
from cartpath.sources import screening
from cartpath.sources.ingest import ingest_table
from cartpath.sources.tables import as_date, materialize, read_table, save_table

COHORT = CohortParams()
PURCHASE = PurchaseParams()
REPORT = ReportParams()


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_sessions")


def _cohort_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = _sessions(spark, data_dir)
    return cohorts.cohort_sessions(sessions, cohorts.new_visitors(sessions, COHORT), COHORT)


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort's sessions, computed once per job and stored.

    Every plan over the cohort reads it several times (visitor aggregates
    joined back to the rows); stored, the lookback-year scan and the NOT IN
    behind it run once instead of once per use.
    """
    return materialize(_cohort_plan(spark, data_dir), "cohort_sessions")


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.session_facts(_cohort(spark, data_dir), COHORT)


def _unranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard table's rows for reports that don't need ``session_rank``, which takes a sort of all sessions."""
    return cohorts.enriched_sessions(_cohort(spark, data_dir), COHORT)


# Visitor cohort and funnels -------------------------------------------------


def active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (account, visitor) pairs seen in the cohort window."""
    return cohorts.active_visitors(_sessions(spark, data_dir), COHORT)


def new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new-visitor cohort, stored as table ``new_visitors``."""
    return save_table(cohorts.new_visitors(_sessions(spark, data_dir), COHORT), "new_visitors", data_dir)


def cohort_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation-window sessions of the cohort, stored as ``cohort_sessions``."""
    return save_table(_cohort_plan(spark, data_dir), "cohort_sessions", data_dir)


def one_time_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort sessions of visitors with exactly one cohort session."""
    return cohorts.one_time_sessions(_cohort(spark, data_dir), COHORT)


def repeat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat visitors' sessions within the horizon, with their first day."""
    return cohorts.repeat_sessions(_cohort(spark, data_dir), COHORT)


def session_funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web session with its four funnel flags."""
    return funnels.session_funnel_flags(_sessions(spark, data_dir))


def session_platform_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web session with its platform and acquisition channel."""
    return funnels.session_platform_channel(_sessions(spark, data_dir))


def visitor_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed-in user or visitor, per cohort visitor."""
    return cohorts.visitor_type_labels(_cohort(spark, data_dir), COHORT)


def visitor_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-touch attribution and repeat bucket, per cohort visitor."""
    return cohorts.visitor_first_touch(_cohort(spark, data_dir), COHORT)


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard table, stored (and overwritten on rerun) as ``session_facts``."""
    return save_table(_facts(spark, data_dir), "session_facts", data_dir)


def one_time_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel of one-time new visitors by visitor type, platform and medium."""
    return funnels.one_time_funnel(_unranked(spark, data_dir))


def repeat_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel of repeat new visitors by profile segment and repeat bucket."""
    return funnels.repeat_funnel(_unranked(spark, data_dir))


def session_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reconciliation row over the dashboard table."""
    return funnels.session_totals(_unranked(spark, data_dir))


def visitor_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort visitors reaching each funnel step, per profile segment."""
    return funnels.visitor_funnel(_unranked(spark, data_dir))


def visitor_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor funnel as conversion rates per segment."""
    return funnels.visitor_conversion_rates(funnels.visitor_funnel(_unranked(spark, data_dir)))


def visitor_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full session history of the cohort visitors with most sessions."""
    return funnels.visitor_drilldown(_facts(spark, data_dir), size=REPORT.drilldown_size)


def visitor_channel_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often cohort visitors return through another channel than their first."""
    return funnels.visitor_channel_switches(_facts(spark, data_dir))


def cohort_conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How quickly new visitors reach their first checkout, by first-touch channel."""
    return funnels.cohort_conversion_curve(_unranked(spark, data_dir))


def session_facts_by_landing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel of the new-visitor cohort by the page class it first landed on."""
    return funnels.session_facts_by_landing_page(_facts(spark, data_dir))


def new_visitor_cohort_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the new visitors of every fortnight get in the funnel.

    Their dashboard tables are stored as ``session_facts_by_cohort``, marked with ``cohort_start``.
    """
    sessions = _sessions(spark, data_dir)
    last_day = sessions.agg(F.max(as_date("dt"))).first()[0] or COHORT.cohort_start
    facts = cohorts.rolling_session_facts(sessions, last_day, COHORT)
    return funnels.new_visitor_cohort_trend(save_table(facts, "session_facts_by_cohort", data_dir, partition_by="cohort_start"))


def session_facts_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the dashboard table that changed between the build at the end of the cohort window and that from all days.

    Both builds are stored as versions of ``session_facts``; the later one is current.
    """
    sessions = _sessions(spark, data_dir)
    early = sessions.where(as_date("dt") <= F.lit(COHORT.cohort_end))
    builds = []
    for rows in (early, sessions):
        cohort = materialize(cohorts.cohort_sessions(rows, cohorts.new_visitors(rows, COHORT), COHORT), "cohort_sessions")
        builds.append(save_table(cohorts.session_facts(cohort, COHORT), "session_facts", data_dir))
    return changed_rows(*builds, "session_id", ignore=["session_rank"])


def repeat_bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort visitors and sessions per visitor type and repeat bucket."""
    return funnels.repeat_bucket_distribution(_unranked(spark, data_dir))


def daily_channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily funnel of all web sessions by platform and channel."""
    return funnels.daily_channel_funnel(_sessions(spark, data_dir))


def checkout_step_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching each checkout step, by platform."""
    return funnels.checkout_step_dropoff(_sessions(spark, data_dir))


def cohort_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly return activity of the new-visitor cohort."""
    return funnels.cohort_weekly_retention(_sessions(spark, data_dir), COHORT)


def sessions_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the cohort window, the scan the cohort steps start from."""
    return funnels.sessions_in_date_range(
        _sessions(spark, data_dir), COHORT.cohort_start, COHORT.cohort_end
    )



# Product views ---------------------------------------------------------------


def _page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_page_views")


def _app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_events")


def web_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web product page views with the viewed product id."""
    return views.web_product_views(_page_views(spark, data_dir), PURCHASE)


def app_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """App product views with the viewed product id."""
    return views.app_product_views(_app_events(spark, data_dir), PURCHASE)


def order_session_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web and app product views of each session of a valid recent order."""
    return views.order_session_views(
        read_table(spark, data_dir, "order_sessions"),
        _page_views(spark, data_dir),
        _app_events(spark, data_dir),
        PURCHASE,
    )


def order_session_views_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-session views as a union: one row per web or app view."""
    return views.order_session_views(
        read_table(spark, data_dir, "order_sessions"),
        _page_views(spark, data_dir),
        _app_events(spark, data_dir),
        PURCHASE,
        merge="union",
    )


def daily_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views and viewing sessions per product and source."""
    return views.daily_product_views(_page_views(spark, data_dir), _app_events(spark, data_dir), PURCHASE)


def top_viewed_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most viewed products of each day across web and app."""
    return views.top_viewed_products_daily(
        _page_views(spark, data_dir), _app_events(spark, data_dir), PURCHASE, REPORT.top_products_per_day
    )


def late_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows filed under a later day than their event time."""
    return views.late_log_rows(_page_views(spark, data_dir), _app_events(spark, data_dir))


def page_view_product_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How web page views resolve to a product id."""
    return views.page_view_product_resolution(_page_views(spark, data_dir))


def heavy_page_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors with an outsized share of a day's page views (crawler screen)."""
    return views.heavy_page_viewers(_page_views(spark, data_dir), REPORT.heavy_viewer_min_share)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product the ten most often viewed in the same sessions."""
    return similar.similar_products(views.product_views(_page_views(spark, data_dir), _app_events(spark, data_dir), PURCHASE))


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kind of page visitors open next within a web session, and on which they leave."""
    return flow.page_flow(_page_views(spark, data_dir))


# Bought versus viewed ----------------------------------------------------------


def _eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.eligible_order_items(
        read_table(spark, data_dir, "order_items"),
        read_table(spark, data_dir, "gift_card_orders"),
        PURCHASE,
    )


def _bought_viewed(spark: SparkSession, data_dir: str, dedupe: bool) -> DataFrame:
    return purchases.bought_viewed(
        read_table(spark, data_dir, "order_items"),
        read_table(spark, data_dir, "gift_card_orders"),
        read_table(spark, data_dir, "order_sessions"),
        _page_views(spark, data_dir),
        _app_events(spark, data_dir),
        read_table(spark, data_dir, "listings"),
        PURCHASE,
        dedupe=dedupe,
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated pair table as a plan, for reports that read it once."""
    return _bought_viewed(spark, data_dir, dedupe=True)


def _stored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated pair table computed once and stored, for reports that
    read it twice (recency ranks or order lags joined back to the rows), so
    the page-view and app-event scans behind it run once."""
    return materialize(_pairs(spark, data_dir), "bought_viewed_distinct")


def eligible_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchased lines that enter the bought-versus-viewed study."""
    return _eligible(spark, data_dir)


def bought_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible line paired with every product viewed in its order's sessions,
    stored as ``bought_viewed``."""
    return save_table(_bought_viewed(spark, data_dir, dedupe=False), "bought_viewed", data_dir)


def bought_viewed_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated pair table every report reads, stored as ``bought_viewed_distinct``."""
    return save_table(_pairs(spark, data_dir), "bought_viewed_distinct", data_dir)


def distinct_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair rows before and after deduplication."""
    return purchases.distinct_row_count(_bought_viewed(spark, data_dir, dedupe=False))


def unlisted_bought_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible lines whose listing is missing from the catalog."""
    return purchases.unlisted_bought_items(_eligible(spark, data_dir), read_table(spark, data_dir, "listings"))


def orders_without_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible orders that have no product view in their sessions."""
    return purchases.orders_without_views(
        _eligible(spark, data_dir),
        read_table(spark, data_dir, "order_sessions"),
        _page_views(spark, data_dir),
        _app_events(spark, data_dir),
        PURCHASE,
    )


def product_view_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: viewing sessions against eligible orders buying it."""
    return purchases.product_view_to_purchase(
        _page_views(spark, data_dir), _app_events(spark, data_dir), _eligible(spark, data_dir), PURCHASE
    )


def purchase_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range, orders and buyers of the pair table."""
    return reports.purchase_coverage(_pairs(spark, data_dir))


def order_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair rows and distinct order-item keys."""
    return reports.order_item_count(_pairs(spark, data_dir))


def views_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-product views per purchased item (truncated ratio)."""
    return reports.views_per_item(_pairs(spark, data_dir))


def order_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sessions, session days, bought and viewed products per order."""
    return reports.order_engagement(_pairs(spark, data_dir))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per (bought top category, viewed top category)."""
    return reports.category_affinity(_pairs(spark, data_dir), REPORT.category_min_orders)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per (bought product, other viewed product)."""
    return reports.product_affinity(_pairs(spark, data_dir), REPORT.product_min_orders)


def purchase_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per view-to-purchase lag in days."""
    return reports.purchase_lag_histogram(_pairs(spark, data_dir))


def purchase_lag_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """View-to-purchase lag by bought category path."""
    return reports.purchase_lag_by_category(_stored_pairs(spark, data_dir))


def same_day_purchase_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders placed the day the bought product was viewed."""
    return reports.same_day_purchase_share(_pairs(spark, data_dir))


def session_recency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair rows with the recency rank of their session day."""
    return reports.session_recency_ranks(_stored_pairs(spark, data_dir))


def earlier_session_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs from session days before the most recent one."""
    return reports.earlier_session_pairs(_stored_pairs(spark, data_dir))


def previous_session_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs from each order's previous session day."""
    return reports.previous_session_pairs(_stored_pairs(spark, data_dir))


def _previous(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.previous_session_views(_stored_pairs(spark, data_dir), REPORT.previous_rank)


def previous_session_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-session pair rows with days to purchase, rebuilt as ``previous_session_views``."""
    return save_table(_previous(spark, data_dir), "previous_session_views", data_dir)


def previous_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category affinity on the previous session day."""
    return reports.previous_category_affinity(_previous(spark, data_dir), REPORT.previous_category_min_orders)


def previous_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product affinity on the previous session day, pairs in two or more orders."""
    return reports.previous_product_affinity(_previous(spark, data_dir), REPORT.previous_product_min_orders)


def order_lag_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """View-to-purchase lag by the device and type of the order's sessions."""
    return reports.order_lag_by_device(_pairs(spark, data_dir))


def order_view_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where pre-purchase views come from, by order session type."""
    return reports.order_view_source_mix(_pairs(spark, data_dir))


def post_order_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose view came after the order day."""
    return reports.post_order_views(_pairs(spark, data_dir))


def approx_purchase_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile lag per bought top category."""
    return reports.approx_purchase_lag_quantiles(_pairs(spark, data_dir), REPORT.quantile_accuracy)


def bought_viewed_reports(spark: SparkSession, data_dir: str, pairs: DataFrame | None = None) -> DataFrame:
    """Store the deduplicated pair table and every report on it, each under its own name, and count their rows.

    The logs are read once, for the pair table; all reports read it as stored. ``pairs``, a pair table
    stored earlier, takes the place of the logs. A rerun makes new versions of all tables. Without any pairs the job fails, as their ratios are undefined.
    """
    stored = {"bought_viewed_distinct": save_table(_pairs(spark, data_dir) if pairs is None else pairs, "bought_viewed_distinct", data_dir)}
    for name, report in reports.pair_reports(REPORT).items():
        source = stored["previous_session_views" if name in reports.OF_PREVIOUS_SESSIONS else "bought_viewed_distinct"]
        stored[name] = save_table(report(source), name, data_dir)
    return spark.createDataFrame([(name, table.count()) for name, table in stored.items()], "table_name string, rows long")


def purchase_intent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each product viewed before an order is to be in it, by models that did not see the order.

    A model of all orders is stored as well, see ``cartpath.plans.intent.load_model``.
    """
    seen = intent.views_before_orders(read_table(spark, data_dir, "order_sessions"), _page_views(spark, data_dir), _app_events(spark, data_dir), PURCHASE)
    rows = materialize(intent.with_bought(intent.viewed_products(seen), read_table(spark, data_dir, "order_items")), "purchase_intent")
    if not rows.isEmpty():
        intent.save_model(intent.fit(rows), spark, data_dir)
    return intent.purchase_intent_scores(rows)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of products that several orders hold, and how far that is beyond chance."""
    lines = purchases.valid_order_items(read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "gift_card_orders"), PURCHASE)
    return carts.bought_together(lines, REPORT.together_min_orders)


# Visitor log ---------------------------------------------------------------------


def visitor_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last active day and session count per visitor."""
    return visitors.visitor_first_seen(_sessions(spark, data_dir))


def visitor_session_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's sessions numbered in time order."""
    return visitors.visitor_session_numbers(_sessions(spark, data_dir))


def visitor_signed_in_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, signed-in sessions and accounts per visitor."""
    return visitors.visitor_signed_in_counts(_sessions(spark, data_dir))


def session_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids stored more than once."""
    return visitors.session_duplicate_report(_sessions(spark, data_dir))


def session_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders linked to each order-leading session."""
    return visitors.session_order_counts(read_table(spark, data_dir, "order_sessions"))


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per day."""
    return visitors.approx_daily_visitors(
        _sessions(spark, data_dir), REPORT.approx_log_registers
    )


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors stitched into identity groups through shared accounts."""
    return visitors.visitor_identity_groups(_sessions(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who filled a cart and never checked out afterwards on any of their browsers."""
    return carts.abandoned_carts(_sessions(spark, data_dir))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkouts credited to the channels of the sessions that led to them."""
    return attribution.channel_attribution(_sessions(spark, data_dir))


def buyer_acquisition_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The platforms and channels that first brought the buyers of each top-level category."""
    return attribution.buyer_acquisition_channels(
        _eligible(spark, data_dir), read_table(spark, data_dir, "listings"), _sessions(spark, data_dir)
    )


# Ingest ------------------------------------------------------------------------------


def ingest_web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, repeat-free web session table, stored partitioned by session day."""
    return ingest_table(spark, data_dir, "web_sessions")


def ingest_web_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, repeat-free page view log, stored partitioned by landing day."""
    return ingest_table(spark, data_dir, "web_page_views")


def ingest_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, repeat-free app event log, stored partitioned by landing day."""
    return ingest_table(spark, data_dir, "app_events")


def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, repeat-free order lines, stored partitioned by order day."""
    return ingest_table(spark, data_dir, "order_items")


def ingest_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, repeat-free order-to-session links."""
    return ingest_table(spark, data_dir, "order_sessions")


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing catalog as the lookup dimension."""
    return ingest_table(spark, data_dir, "listings")


def ingest_gift_card_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, repeat-free gift card purchase log."""
    return ingest_table(spark, data_dir, "gift_card_orders")


def quarantine_unusable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside raw rows that later jobs can't use, and count them by reason."""
    return screening.quarantine_unusable_rows(spark, data_dir)


def session_facts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard table maintained day by day; converges to ``session_facts``."""
    return incremental.session_facts_incremental(
        spark, _sessions(spark, data_dir), data_dir, COHORT
    )
