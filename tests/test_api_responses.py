"""Landed API responses as JSON files read back into pages; records and failures survive."""

import json
import os
import tempfile

from support import data_dir, diff
from tenderscope.sources.feed import RECORD_FIELDS, read_api_pages, read_api_responses
from tenderscope.sources.tables import read_table


def test_json_responses_read_as_pages(spark):
    pages = read_table(spark, data_dir("odd"), "feed_pages").collect()
    root = tempfile.mkdtemp(prefix="run-api-", dir="/tmp")
    for p in pages:
        records = None if p.records is None else [{f: r[f] for f in RECORD_FIELDS} for r in p.records]
        doc = {"success": p.success, "error": p.error, "result": {"records": records}}
        with open(os.path.join(root, f"page-{p.page_id}.json"), "w", encoding="utf-8") as fh:
            json.dump(doc, fh, ensure_ascii=False)
    got = read_api_responses(spark, root)
    cols = ["page_id", "success", "error"]
    assert not diff(got.select(*cols).collect(), [tuple(p[c] for c in cols) for p in pages])
    landed = read_api_pages(read_table(spark, data_dir("odd"), "feed_pages"))
    assert not diff(read_api_pages(got).collect(), landed.collect())
