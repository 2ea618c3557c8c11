"""Validation jobs: rules, key-aligned comparisons, reconciliation, record judging and the
one-row validation report, each over a folder of tables and taking ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryman.operators import checks, compare, defects, judge, matching, profile, reconcile, repair
from ferryman.operators.frames import merge_one_row
from ferryman.plans.judging import landed_replies, placed
from ferryman.plans.migration import run_migration, wide_table
from ferryman.plans.settings import Settings
from ferryman.sources.files import read_json, read_json_if_present, write_json, write_parquet
from ferryman.sources.published import publish
from ferryman.sources.tables import CUSTOMERS, ORDERS, REPLIES, TARGET, read_table, run_dir

SUMMARY_SCHEMA = (
    "total_rule_checks bigint, passed_rule_checks bigint, failed_rule_checks bigint, "
    "semantic_name_pass_rate double, semantic_status_pass_rate double, name_unmatched bigint, "
    "status_unmatched bigint, llm_records_checked bigint, llm_records_equivalent bigint, "
    "validation_agent string, passed boolean")
RULES_SCHEMA = checks.RULE_SCHEMA
COMPARISONS_SCHEMA = (
    "check string, key bigint, presence string, source_value string, target_value string, "
    "score double, passed boolean")
VERDICTS_SCHEMA = (
    "source_order_id bigint, source_customer_id bigint, equivalent boolean, "
    "confidence double, model string, mode string, provider string")
# With the judge on, the summary also says how many records the model left to the offline rule.
JUDGED_SUMMARY_SCHEMA = SUMMARY_SCHEMA.replace("validation_agent", "llm_fallbacks bigint, validation_agent")


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# ----- rules ------------------------------------------------------------------------------

def check_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, target = _tables(spark, tables_dir, ORDERS, TARGET)
    return checks.check_row_count(orders, target)


def check_entity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, target = _tables(spark, tables_dir, CUSTOMERS, TARGET)
    return checks.check_entity_count(customers, target)


def check_no_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_no_duplicates(read_table(spark, tables_dir, TARGET))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_not_null(read_table(spark, tables_dir, TARGET))


def rule_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.rule_suite(*_tables(spark, tables_dir, CUSTOMERS, ORDERS, TARGET))


# ----- comparisons -----------------------------------------------------------------------

def fuzzy_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, target = _tables(spark, tables_dir, ORDERS, TARGET)
    return compare.compare_products(orders, target)


def compare_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, target = _tables(spark, tables_dir, CUSTOMERS, TARGET)
    return compare.compare_names(customers, target)


def compare_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, target = _tables(spark, tables_dir, CUSTOMERS, TARGET)
    return compare.compare_emails(customers, target)


def best_name_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For customers whose target name fails the name comparison, the source customer
    whose name the target name matches best."""
    customers, target = _tables(spark, tables_dir, CUSTOMERS, TARGET)
    return matching.best_name_match(compare.compare_names(customers, target),
                                    compare.source_customer_values(customers, "full_name"))


def compare_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, target = _tables(spark, tables_dir, ORDERS, TARGET)
    return compare.compare_statuses(orders, target)


# ----- reconciliation ----------------------------------------------------------------------

def key_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.key_reconciliation(*_tables(spark, tables_dir, ORDERS, TARGET))


def presence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.presence_counts(*_tables(spark, tables_dir, CUSTOMERS, ORDERS, TARGET))


def duplicate_target_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.duplicate_target_orders(read_table(spark, tables_dir, TARGET))


def duplicate_source_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.duplicate_source_customers(read_table(spark, tables_dir, CUSTOMERS))


def customer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.customer_reconciliation(*_tables(spark, tables_dir, ORDERS, TARGET))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.revenue_reconciliation(*_tables(spark, tables_dir, ORDERS, TARGET))


def status_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.status_vocabulary(read_table(spark, tables_dir, ORDERS))


def status_mapping_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.status_mapping_audit(*_tables(spark, tables_dir, ORDERS, TARGET))


def country_mapping_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.country_mapping_audit(*_tables(spark, tables_dir, CUSTOMERS, TARGET))


def column_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.column_mismatches(*_tables(spark, tables_dir, CUSTOMERS, ORDERS, TARGET))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_customers(*_tables(spark, tables_dir, ORDERS, TARGET))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = (CUSTOMERS, ORDERS, TARGET)
    return profile.null_profile({n: read_table(spark, tables_dir, n) for n in names})


# ----- repair --------------------------------------------------------------------------------

def _expected_and_target(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The wide table of a correct migration, landed under ``out_dir``, and the landed target."""
    write_parquet(wide_table(spark, tables_dir), f"{out_dir}/expected")
    return spark.read.parquet(f"{out_dir}/expected"), read_table(spark, tables_dir, TARGET)


def repair_target_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changes that bring the target in line with the sources, landed together with the repaired table."""
    out_dir = run_dir(spark, "repair_target_orders")
    expected, target = _expected_and_target(spark, tables_dir, out_dir)
    changes = publish(repair.target_changes(expected, target), f"{out_dir}/changes")
    publish(repair.repaired_target(target, changes), f"{out_dir}/repaired")
    return changes


def migration_defect_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kinds of defect in the target, counted; each single defect is landed with its order."""
    out = f"{run_dir(spark, 'migration_defect_causes')}/defects"
    write_parquet(defects.migration_defects(key_reconciliation(spark, tables_dir), column_mismatches(spark, tables_dir)), out)
    return defects.defect_causes(spark.read.schema(defects.DEFECT_SCHEMA).parquet(out))


# ----- judging -----------------------------------------------------------------------------

def _offline(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, orders, target = _tables(spark, tables_dir, CUSTOMERS, ORDERS, TARGET)
    return judge.overlap_verdicts(judge.record_pairs(customers, orders, target))


def overlap_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offline(spark, tables_dir)


def judge_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, orders, target = _tables(spark, tables_dir, CUSTOMERS, ORDERS, TARGET)
    return judge.judge_prompts(judge.record_pairs(customers, orders, target))


def extract_reply_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judge.extract_reply_json(read_table(spark, tables_dir, REPLIES))


def reply_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judge.reply_verdicts(read_table(spark, tables_dir, REPLIES))


def _fallback_verdicts(spark: SparkSession, tables_dir: str, replies: DataFrame) -> DataFrame:
    customers, orders, target = _tables(spark, tables_dir, CUSTOMERS, ORDERS, TARGET)
    return judge.offline_verdicts_for(customers, orders, target,
                                      judge.fallback_order_ids(replies))


def judge_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict per recorded reply; offline verdicts are built only for the orders of
    unusable replies."""
    replies = read_table(spark, tables_dir, REPLIES)
    return judge.judge_with_fallback(replies, _fallback_verdicts(spark, tables_dir, replies))


def judge_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each model's verdict agrees with an exact comparison of the order."""
    expected, target = _expected_and_target(spark, tables_dir, run_dir(spark, "judge_accuracy"))
    return judge.judge_accuracy(reply_verdicts(spark, tables_dir), repair.order_agreement(expected, target))


def latest_reply_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judge.latest_reply_per_order(read_table(spark, tables_dir, REPLIES))


def verdict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    replies = read_table(spark, tables_dir, REPLIES)
    return judge.verdict_counts(replies, _fallback_verdicts(spark, tables_dir, replies))


def reply_failure_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judge.reply_failure_causes(read_table(spark, tables_dir, REPLIES))


def judge_sample(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return judge.judge_sample(*_tables(spark, tables_dir, CUSTOMERS, ORDERS, TARGET), n=n)


# ----- the report ------------------------------------------------------------------------

def report_tables(raw_customers: DataFrame, orders: DataFrame, target: DataFrame, settings: Settings,
                  replies: DataFrame | None = None) -> dict[str, DataFrame]:
    """The rules, comparisons and verdicts of a validation run as lazy plans; the summary is
    derived from them once they are landed (``write_report``). With the judge on, ``replies`` are the
    model's; without it, a sample is judged by the offline rule."""
    rules = checks.rule_suite(raw_customers, orders, target)
    names = compare.compare_names(raw_customers, target, settings.similarity_threshold)
    statuses = compare.compare_statuses(orders, target, settings.similarity_threshold)
    comparisons = (names.select(F.lit("names").alias("check"), F.col("customer_id").alias("key"),
                                *compare.COMPARISON_COLUMNS)
                   .unionByName(statuses.select(F.lit("statuses").alias("check"),
                                                F.col("order_id").alias("key"),
                                                *compare.COMPARISON_COLUMNS)))
    verdicts = (judge.verdicts_for_all(raw_customers, orders, target, replies) if settings.judge
                else judge.judge_sample(raw_customers, orders, target, n=settings.sample_size))
    return {"rules": rules, "comparisons": comparisons, "verdicts": verdicts}


def summarize(rules: DataFrame, comparisons: DataFrame, verdicts: DataFrame,
              schema: str = SUMMARY_SCHEMA) -> DataFrame:
    """The one-row summary of a validation run, with the columns of ``schema``."""
    rule_stats = rules.agg(
        F.count(F.lit(1)).alias("total_rule_checks"),
        F.count_if("passed").alias("passed_rule_checks"),
        F.count_if(~F.col("passed")).alias("failed_rule_checks"))
    both = F.col("presence") == "both"

    def rate(check: str):
        mine = F.col("check") == check
        return F.round(F.try_divide(F.count_if(mine & both & F.col("passed")),
                                    F.count_if(mine & both)), 4)

    comparison_stats = comparisons.agg(
        rate("names").alias("semantic_name_pass_rate"),
        rate("statuses").alias("semantic_status_pass_rate"),
        F.count_if((F.col("check") == "names") & ~both).alias("name_unmatched"),
        F.count_if((F.col("check") == "statuses") & ~both).alias("status_unmatched"))
    verdict_stats = verdicts.agg(
        F.count(F.lit(1)).alias("llm_records_checked"),
        F.count_if("equivalent").alias("llm_records_equivalent"),
        F.count_if(F.col("mode") == judge.OFFLINE_MODEL).alias("llm_fallbacks"),
        F.count_distinct("mode").alias("_modes"),
        F.min("mode").alias("_mode"))
    row = merge_one_row(rule_stats, comparison_stats, verdict_stats)
    agent = (F.when(F.col("_modes") == 0, F.lit("not_run"))
             .when(F.col("_modes") == 1, F.col("_mode")).otherwise(F.lit("mixed")))
    row = row.withColumns({"validation_agent": agent, "passed": F.col("failed_rule_checks") == 0})
    return row.select(*[f.split()[0] for f in schema.split(", ")])


def write_report(tables: dict[str, DataFrame], out_dir: str, schema: str = SUMMARY_SCHEMA) -> dict[str, str]:
    """Land rules, comparisons and verdicts as JSON, then derive the summary from the
    landed tables, so the sampled records are judged once."""
    spark = tables["rules"].sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ("rules", "comparisons", "verdicts", "summary")}
    write_json(tables["rules"], paths["rules"])
    write_json(tables["comparisons"], paths["comparisons"])
    write_json(tables["verdicts"], paths["verdicts"])
    landed = read_report(spark, out_dir)
    write_json(summarize(landed["rules"], landed["comparisons"], landed["verdicts"], schema),
               paths["summary"])
    return paths


def read_report(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """A landed report, read back with its declared schemas (the summary only once it has
    been written)."""
    schemas = {"rules": RULES_SCHEMA, "comparisons": COMPARISONS_SCHEMA,
               "verdicts": VERDICTS_SCHEMA, "summary": SUMMARY_SCHEMA}
    out = {}
    for name, schema in schemas.items():
        df = read_json_if_present(spark, f"{out_dir}/{name}", schema)
        if df is not None:
            out[name] = df
    return out


def validate(raw_customers: DataFrame, orders: DataFrame, target: DataFrame, out_dir: str,
             settings: Settings | None = None, replies: DataFrame | None = None) -> DataFrame:
    """Run every validation stage, land the report and return its summary as landed.

    With the judge on, every target order is sent to the model unless recorded ``replies`` are given.
    A failed call never ends the run: the offline rule judges that order.
    """
    settings = settings or Settings()
    if settings.judge and replies is None:
        pairs = judge.least_alike_pairs(judge.record_pairs(raw_customers, orders, placed(target)))
        replies = landed_replies(pairs, settings.client_factory(), settings.judge_model, out_dir)
    schema = JUDGED_SUMMARY_SCHEMA if settings.judge else SUMMARY_SCHEMA
    paths = write_report(report_tables(raw_customers, orders, target, settings, replies), out_dir, schema)
    return read_json(target.sparkSession, paths["summary"], schema)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row validation summary of the landed target against the sources."""
    customers, orders, target = _tables(spark, tables_dir, CUSTOMERS, ORDERS, TARGET)
    return validate(customers, orders, target, run_dir(spark, "validation_report"))


def validate_with_judge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation summary with every target order judged, from the recorded replies of the model."""
    customers, orders, target, replies = _tables(spark, tables_dir, CUSTOMERS, ORDERS, TARGET, REPLIES)
    return validate(customers, orders, target, run_dir(spark, "validate_with_judge"), Settings(judge=True), replies)


class ValidationFailed(RuntimeError):
    """Raised by a scheduled run after its report is landed, when a rule failed."""


def run_migrate_and_validate(raw_customers: DataFrame, orders: DataFrame, out_dir: str,
                             settings: Settings | None = None, fail_on_rule_failure: bool = True) -> DataFrame:
    """Migrate and land the outputs, read the landed wide table back, validate it against
    the sources, and land the report and the profile of the written table beside it.

    Returns the landed summary. With ``fail_on_rule_failure`` a failed rule also fails the
    run (after everything is written), as a scheduler expects.
    """
    spark = raw_customers.sparkSession
    paths = run_migration(raw_customers, orders, f"{out_dir}/migration", settings=settings)
    written = spark.read.parquet(paths["customer_order_360"])
    summary = validate(raw_customers, orders, written, f"{out_dir}/report", settings)
    write_json(profile.dataset_profile(written), f"{out_dir}/report/profile")
    if fail_on_rule_failure:
        failed = summary.where(~F.col("passed")).limit(1).collect()
        if failed:
            raise ValidationFailed(f"validation rules failed; report in {out_dir}/report")
    return summary


def migrate_and_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled run over the sources; returns the summary row, rule failures included."""
    customers, orders = _tables(spark, tables_dir, CUSTOMERS, ORDERS)
    return run_migrate_and_validate(customers, orders, run_dir(spark, "migrate_and_validate"),
                                    fail_on_rule_failure=False)
