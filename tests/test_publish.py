"""Publication: JSON records and summary, and reading them back without loss."""

from __future__ import annotations

import datetime as dt
import glob
import json

from loyalmix.plans import daily_jobs, dashboard, publish
from tests.conftest import sf_dir

NOW = dt.datetime(2026, 2, 16, 1, 2, 3)


def test_export_round_trip(spark, workdir):
    root = sf_dir("sf0.001")
    meta = daily_jobs.export_snapshot(spark, root, NOW, f"{workdir}/out").first()
    expected = dashboard.export_store_rows(spark, root).drop("position")
    loaded, overall, meta_again = publish.read_export(spark, f"{workdir}/out")
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0
    assert meta.exported_at == "2026-02-16 01:02:03"
    assert (meta.min_date, meta.max_date) == (expected.agg({"d": "min"}).first()[0], expected.agg({"d": "max"}).first()[0])
    assert meta.store_count == expected.select("sc").distinct().count()
    assert overall.count() == dashboard.export_overall_rows(spark, root).count()
    again = publish.read_export(spark, f"{workdir}/out")[0]
    assert sorted(again.collect()) == sorted(loaded.collect())


def test_export_text_keeps_nulls_and_chinese(spark, workdir):
    root = sf_dir("sf0.001")
    daily_jobs.export_snapshot(spark, root, NOW, f"{workdir}/out")
    lines = []
    for path in sorted(glob.glob(f"{workdir}/out/store_daily/part-*")):
        with open(path, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    first = json.loads(lines[0])
    assert list(first) == ["d", "sc", "st", "sn", "ta", "ma", "mr", "oc", "lat", "lon", "addr"]
    assert any(":null" in line for line in lines)
    assert any(any(ord(ch) > 0x2E80 for ch in line) for line in lines)
    assert all("\\u" not in line for line in lines)
    keys = [(json.loads(line)["d"], json.loads(line)["sc"]) for line in lines]
    assert keys == sorted(keys)

