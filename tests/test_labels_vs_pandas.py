"""csv_schema labels against the dtypes pandas.read_csv infers for the same text."""

from __future__ import annotations

import io

import pandas as pd

from loadstar.sources.landing import Landing, csv_schema

# Made-up files for the test.
FILES = {
    "a.csv": ["ID,Name,Age,Zip,Active,Joined",
              "1,Ada,36,007,True,2024-01-01",
              '2,"Lee, ""Jo""",,010,false,2024-01-02',
              "3,NA,41,020,TRUE,2024-01-03"],
    "b.csv": ["k,x,y,z,w",
              "1,1.5,,yes, 7",
              "2,2,,no,-8",
              "3,1e3,,maybe,+9"],
}


def test_labels_match_pandas(spark):
    files = [(path, lines[0], None) for path, lines in FILES.items()]
    records = [(path, i + 1, line) for path, lines in FILES.items() for i, line in enumerate(lines[1:])]
    land = Landing(spark.createDataFrame(files, "file_path string, header string, arrived_at timestamp"),
                   spark.createDataFrame(records, "file_path string, record_no bigint, record string"))
    ours = {(r["file_path"], r["column_name"]): r["data_type"] for r in csv_schema(land).collect()}
    for path, lines in FILES.items():
        frame = pd.read_csv(io.StringIO("\n".join(lines)))
        for column, dtype in frame.dtypes.items():
            assert ours[(path, column.lower())] == str(dtype), (path, column)
