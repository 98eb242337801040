"""Incremental and streaming loads against a full rebuild: out-of-order arrival, repeats and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from support import data_dir, diff
from tenderscope import jobs
from tenderscope.sources.register import read_register_batches
from tenderscope.sources.tables import read_table

ALERT_SCHEMA = ("source string, supplier_id string, supplier_name string, contract_type string, buyer string, "
                "window_start date, n_contracts bigint, window_net decimal(18,2), threshold decimal(18,2), "
                "excess decimal(18,2)")
HHI_SCHEMA = "source string, buyer string, hhi double, n_contracts bigint, total decimal(18,2), n_suppliers bigint"


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_a_batch_that_lands_in_two_files_is_merged_whole(spark):
    """Every batch lands in two files, and the last one is listed only after its first file was seen."""
    d, folder = data_dir("odd"), fresh("run-landed-")
    rows, batches = read_table(spark, d, "register_rows"), read_table(spark, d, "batches")
    read_table(spark, d, "rules").write.parquet(os.path.join(folder, "rules.parquet"))
    for odd_rows, listed in ((1, F.col("batch") != "lote_3"), (0, F.col("batch") == "lote_3")):
        rows.where(F.col("fila") % 2 == odd_rows).coalesce(1).write.mode("append").parquet(os.path.join(folder, "register_rows.parquet"))
        batches.where(listed).write.mode("append").parquet(os.path.join(folder, "batches.parquet"))
        for _ in range(2):
            got = jobs.merge_register_batch(spark, folder).collect()
            assert got and not diff(got, jobs.prepare_register(spark, folder).collect())
    assert not diff(got, jobs.prepare_register(spark, d).collect())


def test_rows_streamed_before_their_batch_is_listed_are_kept(spark):
    d, folder = data_dir("odd"), fresh("run-landed-")
    for name in ("register_rows", "rules"):
        read_table(spark, d, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for listed in (F.col("batch") != "lote_3", F.col("batch") == "lote_3"):
        read_table(spark, d, "batches").where(listed).write.mode("append").parquet(os.path.join(folder, "batches.parquet"))
        got = jobs.stream_register_load(spark, folder).collect()
        assert got and not diff(got, jobs.prepare_register(spark, folder).collect())
