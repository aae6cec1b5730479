"""Jobs over an input folder: each reads the tables it needs and returns its result.

Every job takes ``(spark, folder)`` where ``folder`` holds the input tables
(``topic_messages``, ``batch_offsets``, ``api_responses``,
``demographic_state``, ``geography_state``) as Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import clean, components, shape
from tidewater.operators.parse import keyed_records, parse_records, silver_table
from tidewater.plans import audit, gold, history, monitoring, refresh, reports, retention, topic_checks
from tidewater.plans.customer_views import CustomerViews
from tidewater.session import lasting_path, work_path
from tidewater.sources import responses
from tidewater.streaming import epochs
from tidewater.sources.tables import API_RESPONSES, BATCH_OFFSETS, COUNTER_COMMITS, DEMOGRAPHIC_STATE, GEOGRAPHY_STATE, TOPIC_MESSAGES, VIEW_VERSIONS, delete_made_here, publish_table, read_table, store


def parsed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with lineage, stamped with the offset log's batch clock."""
    return parse_records(read_table(spark, folder, TOPIC_MESSAGES), read_table(spark, folder, BATCH_OFFSETS))


def stored_parsed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows with lineage, written once below the checkpoint root and read back.

    Jobs whose plans read silver in several branches start from this copy, so
    the JSON parse runs once and the lineage is cut.
    """
    return store(parsed_records(spark, folder), work_path(spark, "users_silver"))


def customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and ingest time of every silver row, for jobs that need neither the profile nor the batch clock."""
    return keyed_records(read_table(spark, folder, TOPIC_MESSAGES))


def silver_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, validate and flatten every topic record into the typed silver table."""
    return silver_table(parsed_records(spark, folder))


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of every customer, with a full name."""
    return gold.current_customers(parsed_records(spark, folder))


def profile_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness score and quality label per current customer."""
    return gold.profile_quality(current_customers(spark, folder))


def processing_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from ingest to processing of each current customer's newest version."""
    return gold.processing_latency(current_customers(spark, folder))


def demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers counted by gender, age group and nationality."""
    return gold.demographics(current_customers(spark, folder))


def geography(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers counted by country, state and city."""
    return gold.geography(current_customers(spark, folder))


# --- stored views --------------------------------------------------------------------------


def refresh_view(df: DataFrame, root: str) -> DataFrame:
    """Store a new version of the view kept below ``root`` and return it.

    Each refresh writes a new ``version=`` folder; the newest complete one is
    the view (see :func:`tidewater.streaming.epochs.new_version_path`), so a
    refresh replaces the view for readers without deleting the old files.
    """
    return store(df, epochs.new_version_path(root, "version"))


def refresh_named(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    """Refresh the lasting view ``name`` of an input folder.

    Its table in the catalog is called like its folder, with ``_`` for ``-``, and shows
    the new version from then on.
    """
    root = lasting_path(spark, name, folder)
    path = epochs.new_version_path(root, "version")
    stored = store(df, path)
    publish_table(spark, root.rsplit("/", 1)[-1].replace("-", "_"), path)
    return stored


def current_customers_view(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored current-customer table and return it."""
    return refresh_named(spark, folder, "gold_customers", current_customers(spark, folder))


def profile_quality_view(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored profile-quality table (from the stored customers) and return it."""
    customers = current_customers_view(spark, folder)
    return refresh_named(spark, folder, "gold_data_quality", gold.profile_quality(customers))


def processing_latency_view(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored latency table (from the stored customers) and return it."""
    customers = current_customers_view(spark, folder)
    return refresh_named(spark, folder, "gold_pipeline_metrics", gold.processing_latency(customers))


def customer_refresh(spark: SparkSession, folder: str, last: str = "2026-03-16 00:00:00+00:00") -> DataFrame:
    """Refresh the stored customers, and return those added or replaced since the refresh at ``last``."""
    parsed = stored_parsed_records(spark, folder)
    known = parsed.where(F.col("processing_timestamp") <= F.lit(last).cast("timestamp"))
    before = store(gold.current_customers(known), work_path(spark, "customers_before"))
    after = refresh_named(spark, folder, "gold_customers", gold.current_customers(parsed))
    return gold.changed_customers(before, after)


def daily_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bring the stored customer, quality and latency views up to date day by day, and return what each day changed."""
    views = CustomerViews(spark, root or lasting_path(spark, "daily_refresh", folder))
    views.refresh_daily(read_table(spark, folder, TOPIC_MESSAGES), read_table(spark, folder, BATCH_OFFSETS))
    return views.history()


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored table of cleaned customers and return it."""
    return refresh_named(spark, folder, "clean_customers", clean.clean_customers(current_customers(spark, folder)))


# --- retention -----------------------------------------------------------------------------


def expire_versions(spark: SparkSession, folder: str, now: str = "2026-03-30 00:00:00+00:00", grace: str = "7 days") -> DataFrame:
    """Stored view versions and batch folders that a retention job can delete."""
    return retention.expired_versions(read_table(spark, folder, VIEW_VERSIONS), F.lit(now).cast("timestamp"), grace)


def erase_inactive(spark: SparkSession, folder: str, since: str = "2026-03-16 00:00:00+00:00") -> DataFrame:
    """Build the nine stored tables, replace them by ones without the customers not heard of since, and count rows.

    The tables with the erased rows were made by this run and are deleted at its end.
    """
    work = work_path(spark, "erase_inactive")
    before = refresh.refresh_tables(spark, folder, f"{work}/before")
    after = retention.replace_without_inactive(spark, before, F.lit(since).cast("timestamp"), f"{work}/after")
    counts = store(retention.row_counts(before, after), f"{work}/rows")
    delete_made_here(spark, f"{work}/before")
    return counts


# --- topic and offset-log checks -----------------------------------------------------------


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOPIC_MESSAGES)


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offsets in each partition of the topic."""
    return topic_checks.offset_gaps(_topic(spark, folder))


def duplicate_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records read more than once."""
    return topic_checks.duplicate_offsets(_topic(spark, folder))


def batch_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the offset log covers every topic record exactly once."""
    return topic_checks.batch_coverage(_topic(spark, folder), read_table(spark, folder, BATCH_OFFSETS))


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch volume, validity, distinct customers and clock."""
    return topic_checks.batch_summary(_topic(spark, folder), read_table(spark, folder, BATCH_OFFSETS))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Records more than an hour behind earlier records of their partition."""
    return topic_checks.late_arrivals(_topic(spark, folder))


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records the producer published more than once at different offsets."""
    return topic_checks.redelivered_records(_topic(spark, folder))


def message_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Payload size statistics per topic partition."""
    return topic_checks.message_size_stats(_topic(spark, folder))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of records failing validation, with the reason, stored as a table."""
    return refresh_view(topic_checks.rejected_messages(_topic(spark, folder)), work_path(spark, "users_quarantine"))


def undeclared_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Payload members outside the declared record schema."""
    return shape.undeclared_fields(_topic(spark, folder))


def mistyped_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Declared fields present in valid records but lost to a type mismatch."""
    return shape.mistyped_fields(_topic(spark, folder))


# --- API responses -------------------------------------------------------------------------


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, API_RESPONSES)


def unwrap_responses(spark: SparkSession, folder: str) -> DataFrame:
    """First customer record of each fetched response."""
    return responses.unwrap_responses(_responses(spark, folder))


def publish_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each distinct response's record to the topic (a Parquet topic export offline) and return the messages."""
    path = work_path(spark, "users_created")
    responses.write_to_topic(responses.publish_records(_responses(spark, folder)), fmt="parquet", path=path)
    return spark.read.parquet(path)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that yielded a record and those that failed."""
    return responses.ingest_counts(_responses(spark, folder))


def response_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Responses by HTTP status, with how many yielded a record."""
    return responses.response_errors(_responses(spark, folder))


# --- reports -------------------------------------------------------------------------------


def invalid_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers with missing, unreadable or out-of-range coordinates."""
    return reports.invalid_coordinates(current_customers(spark, folder))


def field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and empty counts for every current-customer column."""
    return reports.field_completeness(current_customers(spark, folder))


def quality_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers per quality label."""
    return reports.quality_label_counts(profile_quality(spark, folder))


def age_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers per age group, with those without an age."""
    return reports.age_group_counts(current_customers(spark, folder))


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Raw value frequencies of low-cardinality customer fields."""
    return reports.value_frequencies(current_customers(spark, folder))


def registration_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers by registration year and quality label."""
    return reports.registration_year_counts(current_customers(spark, folder))


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten places with most current customers."""
    return reports.top_cities(geography(spark, folder))


def hot_users(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty customers with most parsed records."""
    return reports.hot_users(store(customer_keys(spark, folder).select("user_id"), work_path(spark, "keys")))


def new_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Customers first seen per UTC day."""
    return reports.new_customers_daily(store(customer_keys(spark, folder), work_path(spark, "keys")))


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per UTC day and overall."""
    return reports.approx_distinct_users(customer_keys(spark, folder))


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate latency percentiles over current customers."""
    return reports.latency_percentiles(processing_latency(spark, folder))


def latency_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per-record latency per hour of ingest time."""
    return reports.latency_by_hour(parsed_records(spark, folder))


def batch_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch latency of the records it parsed."""
    return reports.batch_latency(parsed_records(spark, folder))


def key_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys that are empty, padded or not lower-case UUIDs."""
    return reports.key_anomalies(customer_keys(spark, folder))


def snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The current-customer table as of 2026-03-16 00:00 UTC of ingest time."""
    return reports.snapshot_as_of(parsed_records(spark, folder))


def demographics_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Demographic counts as of 2026-03-16 00:00 UTC of ingest time."""
    return gold.demographics(snapshot_as_of(spark, folder))


def customers_sharing_email(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers sharing an email once case and surrounding spaces are ignored."""
    return reports.customers_sharing_email(current_customers(spark, folder))


def shared_contact_components(spark: SparkSession, folder: str) -> DataFrame:
    """Customers linked through shared email addresses or phone numbers, as components."""
    work = work_path(spark, "contact_components")
    customers = refresh_view(current_customers(spark, folder), f"{work}/customers")
    return components.shared_contact_components(customers, work)


def customer_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers by country, gender and age group, with all subtotals."""
    return monitoring.customer_dashboard(current_customers(spark, folder))


def regression_alerts(spark: SparkSession, folder: str, margin: float = 0.2) -> DataFrame:
    """Days on which data quality or latency got clearly worse than in the week before."""
    return monitoring.regression_alerts(_topic(spark, folder), parsed_records(spark, folder), margin)


def counter_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from each micro-batch's clock until each counter had applied it."""
    return monitoring.counter_lag(read_table(spark, folder, BATCH_OFFSETS), read_table(spark, folder, COUNTER_COMMITS))


def audit_stored_state(spark: SparkSession, folder: str) -> DataFrame:
    """Customers on which the two stored per-user state tables disagree."""
    return audit.audit_stored_state(read_table(spark, folder, DEMOGRAPHIC_STATE), read_table(spark, folder, GEOGRAPHY_STATE))


# --- history -------------------------------------------------------------------------------


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of every customer, written as a table."""
    return refresh_view(history.customer_history(stored_parsed_records(spark, folder)), work_path(spark, "customer_history"))


def field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Field-level changes between consecutive versions."""
    return history.field_changes(stored_parsed_records(spark, folder))


def customer_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose place changed between consecutive versions."""
    return history.customer_moves(stored_parsed_records(spark, folder))


def version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of versions per customer."""
    return history.version_counts(parsed_records(spark, folder))


# --- audits over the stored tables ---------------------------------------------------------


def stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Refresh the nine stored tables below a fresh work folder."""
    return refresh.refresh_tables(spark, folder, work_path(spark, "tables"))


def audit_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Size and freshness of the nine stored tables."""
    return audit.audit_tables(stored_tables(spark, folder))


def audit_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with more than one silver row."""
    return audit.audit_duplicate_keys({"users_silver": customer_keys(spark, folder)})


def audit_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Records without a customer key, after and before validation."""
    return audit.audit_null_keys({"users_silver": customer_keys(spark, folder), "users_bronze": _topic(spark, folder)})


def audit_negative_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Negative latencies after and before clamping."""
    customers = store(current_customers(spark, folder).select("user_id", "injection_timestamp", "processing_timestamp"), work_path(spark, "clocks"))
    return audit.audit_negative_latency({"gold_customers": customers, "gold_pipeline_metrics": gold.processing_latency(customers)})


def audit_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Seven stored table row counts side by side."""
    return audit.audit_reconciliation(stored_tables(spark, folder))


def audit_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Invariants of the drained stored tables."""
    return audit.audit_invariants(stored_tables(spark, folder))
