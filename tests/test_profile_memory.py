"""What the column profile holds per counted value."""

from __future__ import annotations

import datetime as dt

from loadstar.operators import profile
from loadstar.sources.landing import Landing


def test_counted_values_do_not_carry_their_files_path(spark, monkeypatch):
    # Made-up files with long paths.
    paths = [f"/landing/{'deep/' * 20}{n}.csv" for n in "ab"]
    landing = Landing(spark.createDataFrame([(p, "id,v", dt.datetime(2026, 1, 1)) for p in paths],
                                            "file_path string, header string, arrived_at timestamp_ntz"),
                      spark.createDataFrame([(paths[0], 1, "1,x"), (paths[0], 2, "2,x")], "file_path string, record_no bigint, record string"))
    scan, scanned = profile.csv_scan_all_files, []
    monkeypatch.setattr(profile, "csv_scan_all_files", lambda part: scanned.append(scan(part)) or scanned[-1])
    found = profile.column_profile(landing).collect()
    assert {(r.file_path, r.column_name): (r.n_records, r.n_distinct, r.top_value) for r in found} == {
        (paths[0], "id"): (2, 2, "1"), (paths[0], "v"): (2, 1, "x"), (paths[1], "id"): (0, 0, None), (paths[1], "v"): (0, 0, None)}
    assert max(len(r.file_path) for r in scanned[0].collect()) < 20
