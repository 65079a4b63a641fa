"""Check that JOBS.md stays in sync with the query catalog."""

import re
from pathlib import Path

from billfold.queries.catalog import all_queries


def test_jobs_doc_lists_every_job_once():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert re.findall(r"(?m)^\| `(\w+)`", jobs_doc) == list(all_queries())
