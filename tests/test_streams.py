import os

import pytest

from prlens.plans import ingest, streams, warehouse
from tests.conftest import data_dir

JOBS = [
    (streams.stream_stage_raw_zone, warehouse.stage_raw_zone),
    (streams.stream_latest_pr_state, warehouse.upsert_latest_pull_requests),
    (streams.stream_fetch_pages, ingest.fetch_pages),
    (streams.stream_parse_page_records, ingest.parse_page_records),
    (streams.stream_rejected_page_records, ingest.rejected_page_records),
]


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """The tables as folders of three part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("raw_prs", "api_pages", "repositories"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).repartition(3) \
            .write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("stream, batch", JOBS, ids=lambda job: job.__name__)
def test_streams_read_every_part_file(spark, parts, stream, batch):
    got, expected = stream(spark, parts, max_files=1), batch(spark, data_dir("sf0.001"))
    got_rows = sorted(map(str, got.collect()))
    assert got_rows and got_rows == sorted(map(str, expected.select(got.columns).collect()))
