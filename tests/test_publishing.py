"""Publishing jobs write their outputs and report what they wrote, as their SQL states."""

import os

import pytest
from ledgerline.plans import sales_publish
from tests.compare import data_dir


def test_reports_written_beside_the_quarantine(spark, scratch):
    rejected = sales_publish.publish_sales_reports(spark, data_dir("sf0.001"), scratch)
    assert rejected.count() > 0
    assert sorted(os.listdir(scratch)) == sorted([*sales_publish.SALES_REPORTS, "rejected_rows"])
