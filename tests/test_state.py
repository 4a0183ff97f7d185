"""Jobs that keep state across runs: upsert, incremental refresh, streams,
identity resolution."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from prlens.operators.components import connected_components
from prlens.operators.identities import author_identities
from prlens.operators.upsert import LatestStateTable, latest_versions
from prlens.plans.incremental import StarMarts, refresh_star
from prlens.plans.star import star_from_raw
from prlens.plans.warehouse import landing_key, upsert_latest_pull_requests
from prlens.schemas import RAW_PR
from prlens.streaming import jobs
from prlens.streaming.sources import api_page_stream, raw_landing_stream
from prlens.sources import api_pages as ap
from tests import fixture
from tests.pages import obj, page, pages_df


def landings(spark):
    """The fixture landed three times: an open version, the final one, and a
    late re-landing of the final one; plus an identical repeated row."""
    base = fixture.raw_rows()
    first, rows = [], []
    for r in base:
        early = list(r)
        early[3], early[7], early[8], early[9] = "open", early[6], None, None
        early[14] = fixture.ts("2024-01-01T00:00:00Z")
        first.append(tuple(early))
    second = [tuple(list(r[:14]) + [fixture.ts("2024-02-01T00:00:00Z")]) for r in base]
    late = [tuple(list(r[:14]) + [fixture.ts("2024-05-01T00:00:00Z")]) for r in base[:4]]
    rows = first + second + late + [second[0]]
    return spark.createDataFrame(rows, RAW_PR)


def as_set(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_latest_version_wins_and_counts_versions(spark):
    got = {r["pr_id"]: r for r in latest_versions(landings(spark)).collect()}
    assert len(got) == 12
    assert got[101]["versions"] == 4 and got[105]["versions"] == 2
    assert got[101]["pr_state"] == "closed" and got[101]["is_merged"]
    assert str(got[101]["snapshot_at"]).startswith("2024-05-01")


def test_upsert_in_any_order_and_reapplied_equals_one_run(spark, out_dir):
    raw = landings(spark).withColumn("input_key", landing_key())
    table = LatestStateTable(spark, out_dir)
    keys = [r[0] for r in raw.select("input_key").distinct().collect()]
    for key in reversed(sorted(keys)):
        part = raw.where(F.col("input_key") == key)
        table.apply(latest_versions(part), part.select("input_key").distinct())
    expected = as_set(latest_versions(raw))
    assert as_set(table.current()) == expected


def test_refresh_equals_full_rebuild_wherever_split(spark, tmp_path):
    raw = landings(spark)
    registry = fixture.registry_df(spark)
    full = star_from_raw(raw, registry)
    for i, split in enumerate(["2023-12-01", "2024-01-15", "2024-03-01"]):
        path = str(tmp_path / f"marts{i}")
        refresh_star(spark, raw, registry, path, up_to=dt.datetime.fromisoformat(split + "T00:00:00+00:00")) \
            if split != "2023-12-01" else None
        counts = {r[0]: r[1] for r in refresh_star(spark, raw, registry, path).collect()}
        again = {r[0]: r[1] for r in refresh_star(spark, raw, registry, path).collect()}
        assert counts == again == {"dim_repositories": 2, "dim_authors": 6, "fact_pull_requests": raw.count()}
        marts = StarMarts(spark, path)
        assert as_set(marts.fact()) == as_set(full.fact)
        assert as_set(marts.dimension("dim_repositories")) == as_set(full.dim_repositories)
        assert as_set(marts.dimension("dim_authors")) == as_set(full.dim_authors)


def write_file(df, path):
    pq.write_table(df.toArrow(), path)


def write_landing_files(spark, df, folder, key="snapshot_at"):
    """One Parquet file per landing, written in landing order."""
    os.makedirs(folder, exist_ok=True)
    for i, value in enumerate(sorted(r[0] for r in df.select(key).distinct().collect())):
        write_file(df.where(F.col(key) == F.lit(value)), os.path.join(folder, f"landing-{i:04d}.parquet"))


def test_stage_stream_resumes_without_loss_or_repeats(spark, tmp_path):
    raw = landings(spark)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    first = raw.where(F.col("snapshot_at") < F.lit(fixture.ts("2024-03-01T00:00:00Z")))
    write_landing_files(spark, first, src)
    jobs.run_stage_stream(spark, raw_landing_stream(spark, src), out)
    late = raw.where(F.col("snapshot_at") >= F.lit(fixture.ts("2024-03-01T00:00:00Z")))
    write_file(late, os.path.join(src, "landing-9999.parquet"))
    got = jobs.run_stage_stream(spark, raw_landing_stream(spark, src), out)
    assert as_set(got) == as_set(star_from_raw(raw, fixture.registry_df(spark)).staging)


def test_latest_state_stream_equals_batch_upsert(spark, tmp_path):
    raw = landings(spark)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    write_landing_files(spark, raw, src)
    got = jobs.run_latest_state_stream(spark, raw_landing_stream(spark, src, max_files_per_trigger=1), out)
    assert as_set(got) == as_set(latest_versions(raw))
    again = jobs.run_latest_state_stream(spark, raw_landing_stream(spark, src, max_files_per_trigger=1), out)
    assert as_set(again) == as_set(latest_versions(raw))


def test_weekday_intake_stream_counts_registered_rows(spark, tmp_path):
    raw = landings(spark)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    write_landing_files(spark, raw, src)
    got = jobs.run_weekday_intake_stream(spark, raw_landing_stream(spark, src, max_files_per_trigger=2),
                                         fixture.registry_df(spark), out)
    total = {r[0]: r[1] for r in got.groupBy("repository_name").agg(F.sum("prs_opened")).collect()}
    assert total == {"alpha": 7 * 2 + 4 + 1, "beta": 5 * 2}


def test_page_streams_equal_batch_decisions(spark, tmp_path):
    rows = [
        page(1, "r", 3, objects=[obj(3)]),
        page(1, "r", 1, objects=[obj(1), obj(2, created="bad")]),
        page(1, "r", 2, objects=[obj(2)]),
        page(1, "r", 4, objects=[]),
        page(1, "r", 5, objects=[obj(9)]),
        page(2, "s", 1, status=429),
        page(3, "t", 2, objects=[obj(4)]),
        page(4, "u", 1, objects=[obj(5)], max_pages=1),
        page(4, "u", 2, objects=[obj(6)], max_pages=1),
    ]
    df = pages_df(spark, rows)
    src = str(tmp_path / "src")
    os.makedirs(src)
    # responses arrive in three files, out of page order, one of them twice
    for i, idx in enumerate([[0, 6], [1, 5, 7], [2, 3, 4, 8, 0]]):
        write_file(pages_df(spark, [rows[j] for j in idx]), os.path.join(src, f"pages-{i}.parquet"))
    stream = api_page_stream(spark, src, max_files_per_trigger=1)
    got = jobs.run_fetch_pages_stream(spark, stream, str(tmp_path / "decisions"))
    assert as_set(got) == as_set(ap.fetch_pages(df))
    valid, rejected = jobs.run_parse_records_stream(
        spark, api_page_stream(spark, src, max_files_per_trigger=1), str(tmp_path / "records"))
    assert as_set(valid) == as_set(ap.parse_page_records(df))
    assert as_set(rejected) == as_set(ap.rejected_page_records(df))


def brute_force_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_login = {}
    for uid, login in pairs:
        find(uid)
        if login is not None:
            by_login.setdefault(login, []).append(uid)
    for ids in by_login.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {uid: min(u for u in parent if find(u) == find(uid)) for uid in parent}


def test_identities_follow_long_login_chains(spark):
    # made-up accounts: a chain 1-2-...-40 linked by shared logins, a star,
    # a NULL login and a loner
    pairs = [(i, f"l{i}") for i in range(1, 41)] + [(i + 1, f"l{i}") for i in range(1, 40)]
    pairs += [(100, "hub"), (101, "hub"), (102, "hub"), (103, None), (200, "solo")]
    rows = [(1000 + n, 1, "r", "open", "t", (login, uid), fixture.SNAPSHOT, fixture.SNAPSHOT, None, None,
             None, None, None, None, fixture.SNAPSHOT) for n, (uid, login) in enumerate(pairs)]
    got = {r["author_id"]: r for r in author_identities(spark.createDataFrame(rows, RAW_PR)).collect()}
    expected = brute_force_components(pairs)
    assert {k: v["identity_id"] for k, v in got.items()} == expected
    assert got[40]["component_ids"] == 40 and got[40]["component_logins"] == 40
    assert got[103]["identity_id"] == 103 and got[103]["component_logins"] == 0
    assert got[102]["identity_id"] == 100 and got[102]["component_ids"] == 3


@pytest.mark.parametrize("order", ["rising then falling", "shuffled"])
def test_components_of_long_chains_in_any_order(spark, order):
    # a chain of 1,000 ids; the smallest id must reach both ends
    ids = list(range(1, 1001))
    if order == "shuffled":
        random.Random(3).shuffle(ids)
    else:
        ids = ids[::2] + ids[1::2][::-1]
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(5000, 5001), (5001, 5000), (6000, 6000)], "src long, dst long")
    got = dict(connected_components(edges).collect())
    assert got == {**dict.fromkeys(ids, 1), 5000: 5000, 5001: 5000, 6000: 6000}


def test_landings_of_the_same_instant_are_all_applied(spark, tmp_path):
    # made-up landings: two repositories land at the same instant, in separate runs
    rows = landings(spark).withColumn("snapshot_at", F.lit(fixture.SNAPSHOT))
    rows.where("repository_name = 'alpha'").write.parquet(f"{tmp_path}/raw_prs.parquet")
    upsert_latest_pull_requests(spark, str(tmp_path), f"{tmp_path}/out")
    rows.where("repository_name = 'beta'").write.mode("append").parquet(f"{tmp_path}/raw_prs.parquet")
    got = upsert_latest_pull_requests(spark, str(tmp_path), f"{tmp_path}/out")
    assert {r[0] for r in got.select("repository_name").distinct().collect()} == {"alpha", "beta"}


def test_inputs_with_a_scheme_keep_their_folder(monkeypatch, tmp_path):
    from prlens.workspace import input_key

    before = input_key("hdfs:///data/prs")
    monkeypatch.chdir(tmp_path)
    assert input_key("hdfs:///data/prs/") == before != input_key("hdfs:///data/other")


def test_merges_rewrite_only_touched_buckets(spark, out_dir):
    raw = landings(spark).withColumn("input_key", landing_key())
    table = LatestStateTable(spark, out_dir, bucket_width=100)   # ids 101-107 and 201-205
    first = raw.where(F.col("repository_name") == "alpha")
    table.apply(latest_versions(first), first.select("input_key").distinct())
    second = raw.where(F.col("repository_name") == "beta")
    table.apply(latest_versions(second), second.select("input_key").distinct())
    assert sorted((b, v) for b, v, _ in table.manifest()) == [(1, 1), (2, 2)]
    assert as_set(table.current()) == as_set(latest_versions(raw))


def test_unlogged_merge_is_ignored_and_redone(spark, out_dir):
    raw = landings(spark).withColumn("input_key", landing_key())
    table = LatestStateTable(spark, out_dir, bucket_width=100)
    alpha = raw.where(F.col("repository_name") == "alpha")
    table.apply(latest_versions(alpha), alpha.select("input_key").distinct())
    before = as_set(table.current())
    # a merge that stopped after writing its data and bucket list, before its log
    stray = latest_versions(raw).limit(2).withColumn("pr_title", F.lit("half-written"))
    stray.write.parquet(os.path.join(out_dir, "data", "version=2", "attempt=astopped", "bucket=1"))
    spark.createDataFrame([(2, "astopped", 1)], "version long, attempt string, bucket long") \
        .write.mode("append").parquet(os.path.join(out_dir, "_buckets"))
    assert as_set(table.current()) == before
    beta = raw.where(F.col("repository_name") == "beta")
    assert table.apply(latest_versions(beta), beta.select("input_key").distinct()) == 2
    assert as_set(table.current()) == as_set(latest_versions(raw))


def test_workspace_is_the_checkpoint_folder(spark):
    from prlens.workspace import job_dir, shared_root

    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    assert job_dir(spark, "/data/a", "x").startswith(root) and job_dir(spark, "/data/a", "x") != \
        job_dir(spark, "/data/b", "x")
