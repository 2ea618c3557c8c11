"""The command line runs jobs in the current session and writes their outputs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from ferryman.__main__ import main


def test_migrate_and_publish(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    out = str(tmp_path / "migration")
    assert main(["migrate", "--tables", tables, "--out", out, "--cluster", "4"]) == 0
    assert sorted(os.listdir(out)) == ["customer_order_360", "customer_order_360_csv",
                                       "migrated_customers", "migrated_orders", "order_rejects"]
    assert spark.read.parquet(f"{out}/customer_order_360").count() == \
        pq.read_metadata(f"{tables}/shop_orders.parquet").num_rows
    messages = str(tmp_path / "messages")
    assert main(["publish", "--tables", tables, "--out", messages]) == 0
    assert spark.read.text(messages).count() == pq.read_metadata(
        f"{tables}/shop_orders.parquet").num_rows


def test_tables_are_required():
    with pytest.raises(SystemExit):
        main(["publish", "--out", "/nonexistent"])


def test_settings_and_failed_rules_reach_the_command_line(spark, data_root, tmp_path):
    tables, settings = f"{data_root}/odd", tmp_path / "run.json"
    settings.write_text('{"status_map": {}, "sample_size": 2}')
    spark.read.parquet(f"{tables}/crm_customers.parquet").write.option("header", True).option("escape", '"').csv(str(tmp_path / "export"))
    out = str(tmp_path / "out")
    # The export repeats customers, so the rule on their number fails.
    assert main(["migrate-and-validate", "--tables", tables, "--customers-csv", str(tmp_path / "export"),
                 "--settings", str(settings), "--out", out]) == 1
    assert spark.read.parquet(f"{out}/migration/customer_order_360").where("normalized_status IS NOT NULL").count() == 0
    assert spark.read.json(f"{out}/report/summary").first().llm_records_checked == 2
