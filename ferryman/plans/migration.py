"""Migration jobs over a folder of tables (``crm_customers`` and ``shop_orders``).

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame, except the jobs
that must land output, which write under the session's shared work folder and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ferryman.operators import customers as customer_operators
from ferryman.operators import migrate, policy, profile, quarantine, reconcile
from ferryman.plans.settings import Settings
from ferryman.sources.files import read_csv_raw, write_csv, write_parquet
from ferryman.sources.layout import read_clustered, write_clustered
from ferryman.sources.published import publish
from ferryman.sources.sql_table import bind_schema
from ferryman.sources.tables import CUSTOMERS, ORDERS, read_table, run_dir


def _sources(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, CUSTOMERS), read_table(spark, tables_dir, ORDERS)


def write_migration(customers: DataFrame, orders: DataFrame, wide: DataFrame,
                    out_dir: str, sort_output: bool = False,
                    cluster_partitions: int | None = None,
                    customers_landed: bool = False) -> dict[str, str]:
    """Land the three migrated tables as Parquet (replacing earlier output) and the wide
    table as one header CSV dataset. Rerunning on the same input gives the same tables.

    ``cluster_partitions`` hash-partitions the wide table by customer before it is
    written, so each file holds whole customers; ``sort_output`` range-partitions and sorts
    it by (customer_id, order_id) instead, as the last step before the sink.
    """
    if sort_output:
        wide = wide.orderBy("customer_id", "order_id")
    elif cluster_partitions:
        wide = wide.repartition(cluster_partitions, "customer_id")
    paths = {
        "migrated_customers": f"{out_dir}/migrated_customers",
        "migrated_orders": f"{out_dir}/migrated_orders",
        "customer_order_360": f"{out_dir}/customer_order_360",
        "customer_order_360_csv": f"{out_dir}/customer_order_360_csv",
    }
    if not customers_landed:
        write_parquet(customers, paths["migrated_customers"])
    write_parquet(orders, paths["migrated_orders"])
    write_parquet(wide, paths["customer_order_360"])
    return _write_csv_copy(wide, paths)


def _write_csv_copy(wide: DataFrame, paths: dict[str, str]) -> dict[str, str]:
    # The CSV copy is made from the landed Parquet, so the join runs once.
    written = wide.sparkSession.read.parquet(paths["customer_order_360"])
    write_csv(written, paths["customer_order_360_csv"])
    return paths


def run_migration(raw_customers: DataFrame, orders: DataFrame, out_dir: str,
                  sort_output: bool = False,
                  cluster_partitions: int | None = None, settings: Settings | None = None) -> dict[str, str]:
    """Bind the order table to its declared schema (rows missing a key go to a rejects
    dataset), clean, deduplicate and join, then land every output under ``out_dir``."""
    settings = settings or Settings()
    bound, rejects = bind_schema(orders, T._parse_datatype_string(ORDER_TABLE_SCHEMA),
                                 ORDER_KEYS)
    write_parquet(rejects, f"{out_dir}/order_rejects")
    spark = raw_customers.sparkSession
    # The deduplicated customers are landed first and the join reads them back, so the
    # customer shuffle runs once for both outputs.
    customers_path = f"{out_dir}/migrated_customers"
    write_parquet(migrate.migrate_customers(raw_customers, settings.country_map), customers_path)
    customers = spark.read.parquet(customers_path)
    migrated_orders = migrate.migrate_orders(bound, settings.status_map)
    wide = migrate.enrich_orders(migrated_orders, customers)
    return write_migration(customers, migrated_orders, wide, out_dir, sort_output,
                           cluster_partitions, customers_landed=True)


def customer_order_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-level wide table: landed with the migrated customers and orders, and
    returned as written."""
    raw_customers, orders = _sources(spark, tables_dir)
    paths = run_migration(raw_customers, orders, run_dir(spark, "customer_order_360"))
    return spark.read.parquet(paths["customer_order_360"])


def migrate_csv_export(spark: SparkSession, export: str, orders: DataFrame, out_dir: str,
                       settings: Settings | None = None) -> DataFrame:
    """The wide table from a customer export in header CSV files (a file or a folder of files) and an
    order table, landed like that of ``run_migration``. Empty fields count as null."""
    raw = read_csv_raw(spark, export, null_text="").replace("", None)
    return spark.read.parquet(run_migration(raw, orders, out_dir, settings=settings)["customer_order_360"])


def gated_migration(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Every order with the reason why the data policies hold it back, if any.

    Orders without a reason are published as the migrated wide table, the others as a quarantine; earlier
    output stays readable until the new one is complete.
    """
    settings = settings or Settings()
    out_dir = run_dir(spark, "gated_migration")
    # Landed first: looking for customers with very many orders then reads one column of it.
    write_parquet(wide_table(spark, tables_dir), f"{out_dir}/wide")
    judged = policy.with_reasons(spark.read.parquet(f"{out_dir}/wide"), read_table(spark, tables_dir, CUSTOMERS),
                                 settings.allow_null_customer_email, settings.allow_duplicate_customer_id)
    write_parquet(judged, f"{out_dir}/judged")
    judged = spark.read.parquet(f"{out_dir}/judged")
    publish(judged.where("reason IS NOT NULL"), f"{out_dir}/quarantine")
    publish(judged.where("reason IS NULL").drop("reason"), f"{out_dir}/customer_order_360")
    return judged


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per customer, published; the migrated customers and orders are landed by customer, so that
    this and later jobs per customer need no shuffle."""
    raw_customers, orders = _sources(spark, tables_dir)
    out_dir = run_dir(spark, "customer_profiles")
    for name, df in (("customers", migrate.migrate_customers(raw_customers)), ("orders", migrate.migrate_orders(orders))):
        write_clustered(df, f"{out_dir}/{name}", "customer_id")
    profiles = customer_operators.customer_profiles(*(read_clustered(spark, f"{out_dir}/{n}") for n in ("customers", "orders")))
    return publish(profiles.select(*customer_operators.PROFILE_COLUMNS), f"{out_dir}/profiles")


def wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table as a lazy plan over the migrated customers, which are landed first.

    Spark splits a customer with very many orders over several tasks only where the join
    reads both sides from a plain shuffle, not from the aggregate that selects survivors.
    """
    raw_customers, orders = _sources(spark, tables_dir)
    path = f"{run_dir(spark, 'wide_table')}/migrated_customers"
    write_parquet(migrate.migrate_customers(raw_customers), path)
    return migrate.enrich_orders(migrate.migrate_orders(orders), spark.read.parquet(path))


def migrate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, deduplicated customers, landed as Parquet and returned as written."""
    out = f"{run_dir(spark, 'migrate_customers')}/migrated_customers"
    write_parquet(migrate.migrate_customers(read_table(spark, tables_dir, CUSTOMERS)), out)
    return spark.read.parquet(out)


def migrate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned orders with their normalized status, landed as Parquet."""
    out = f"{run_dir(spark, 'migrate_orders')}/migrated_orders"
    write_parquet(migrate.migrate_orders(read_table(spark, tables_dir, ORDERS)), out)
    return spark.read.parquet(out)


def wide_table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five wide-table rows by (customer_id, order_id): a top-k, so each task
    keeps five rows and nothing else is sorted."""
    return wide_table(spark, tables_dir).orderBy("customer_id", "order_id").limit(5)


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_customers, orders = _sources(spark, tables_dir)
    return reconcile.orphan_orders(orders, raw_customers)


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_customers, orders = _sources(spark, tables_dir)
    return reconcile.customers_without_orders(raw_customers, orders)


def customer_key_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows whose key is unusable, landed as a rejects dataset."""
    rejects = quarantine.customer_key_quarantine(read_table(spark, tables_dir, CUSTOMERS))
    out = f"{run_dir(spark, 'customer_key_quarantine')}/rejects"
    write_parquet(rejects, out)
    return spark.read.parquet(out)


def bad_timestamp_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable time texts of both sources, landed as a rejects dataset."""
    raw_customers, orders = _sources(spark, tables_dir)
    out = f"{run_dir(spark, 'bad_timestamp_quarantine')}/rejects"
    write_parquet(quarantine.bad_timestamp_quarantine(raw_customers, orders), out)
    return spark.read.parquet(out)


def customers_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine.customers_typed_scan(read_table(spark, tables_dir, CUSTOMERS))


def migration_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_customers, orders = _sources(spark, tables_dir)
    return profile.migration_row_counts(raw_customers, orders)


def status_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.status_value_counts(read_table(spark, tables_dir, ORDERS))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.dataset_profile(wide_table(spark, tables_dir))


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.revenue_by_country(wide_table(spark, tables_dir))


def approx_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_duplicate_keys(read_table(spark, tables_dir, CUSTOMERS))


ORDER_TABLE_SCHEMA = (
    "order_id bigint, customer_ref bigint, product_name string, order_amount double, "
    "order_status string, created_at string")
ORDER_KEYS = ("order_id", "customer_ref")


def extract_orders(source: DataFrame, out_dir: str) -> DataFrame:
    """Bind a whole order table to its declared schema and land it in ranges of the order id, which later
    readers of some orders can skip by. Rows without a required key are landed as rejects, with its name."""
    bound, rejects = bind_schema(source, T._parse_datatype_string(ORDER_TABLE_SCHEMA), ORDER_KEYS)
    write_parquet(bound.repartitionByRange("order_id"), f"{out_dir}/orders")
    write_parquet(rejects, f"{out_dir}/rejects")
    return source.sparkSession.read.parquet(f"{out_dir}/orders")


def extract_orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table, bound to its schema and landed."""
    return extract_orders(read_table(spark, tables_dir, ORDERS), run_dir(spark, "extract_orders_table"))
