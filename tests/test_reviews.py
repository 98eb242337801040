"""Review tables on small made-up registers, with results worked out by hand."""

import datetime as dt

from support import data_dir
from test_indicators import contracts

from tenderscope import config as C
from tenderscope import jobs
from tenderscope.sources.register import REGISTER_CELLS


def register(spark, rows):
    """Sheet rows below the title rows, from dicts; other cells are null."""
    names = ["batch", "batch_rank", "fila", *[name for _, name in REGISTER_CELLS]]
    schema = "batch string, batch_rank int, fila bigint, " + ", ".join(f"{n} string" for n in names[3:])
    filled = [{"batch": "one", "batch_rank": 1, "fila": i, **r} for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in filled], schema)


def test_recovered_awards_are_none_of_the_loaded(spark):
    folder = data_dir("odd")
    recovered, loaded = jobs.recover_feed_awards(spark, folder), jobs.prepare_feed(spark, folder)
    assert recovered.columns == list(C.CONTRACT_COLUMNS)
    assert recovered.count() > 0 and recovered.join(loaded, "ingest_seq").count() == 0
