"""Streaming jobs: the final tables equal the batch answers, also after a stop and a restart."""

import os
import shutil
import time

import pyarrow.parquet as pq

from tests.compare import assert_same, duck
from wayfarer import jobs
from wayfarer.operators import features_sql as fs
from wayfarer.operators import reports_sql as rs
from wayfarer.sources.tables import read_table
from wayfarer.streaming import personas as sp
from wayfarer.streaming import sessions as ss
from wayfarer.streaming import tables


def _split(src: str, parts: int, dest: str) -> list[str]:
    """Write the session table as ``parts`` files in row order, oldest first."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _staged(odd_dir, tmp_path, parts=4):
    staging = str(tmp_path / "staging")
    files = _split(os.path.join(odd_dir, "sessions.parquet"), parts, staging)
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    return files, inbox


def _deliver(files, inbox):
    for f in files:
        shutil.copy2(f, inbox)
    time.sleep(0.01)


def test_daily_sessions_survive_restart(spark, odd_dir, tmp_path):
    files, inbox = _staged(odd_dir, tmp_path)
    table, ck = str(tmp_path / "daily"), str(tmp_path / "ck")
    _deliver(files[:2], inbox)
    ss.run_daily_sessions(ss.session_stream(spark, inbox, files_per_batch=1), table, ck)
    _deliver(files[2:], inbox)
    ss.run_daily_sessions(ss.session_stream(spark, inbox, files_per_batch=1), table, ck)
    assert len(tables.committed_versions(spark, table)) == 4
    got = tables.read_version(spark, table, ss.DAILY_SCHEMA)
    assert_same(got, duck(odd_dir, rs.STREAMING_DAILY_SESSIONS_SQL), ["day"])


def test_replayed_batch_does_not_double_count(spark, odd_dir, tmp_path):
    files, inbox = _staged(odd_dir, tmp_path, parts=2)
    table, ck = str(tmp_path / "active"), str(tmp_path / "ck")
    _deliver(files, inbox)
    ss.run_active_users(ss.session_stream(spark, inbox, files_per_batch=1), table, ck)
    # Drop the last commit and its table version, as if the query stopped mid-batch; the restart
    # replays that batch from the same offsets.
    for name in ("1", ".1.crc"):
        marker = os.path.join(ck, "commits", name)
        if os.path.exists(marker):
            os.remove(marker)
    os.remove(os.path.join(tables.version_path(table, 1), "_SUCCESS"))
    ss.run_active_users(ss.session_stream(spark, inbox, files_per_batch=1), table, ck)
    got = tables.read_version(spark, table, ss.ACTIVE_SCHEMA)
    assert_same(got, duck(odd_dir, rs.ACTIVE_USERS_SQL), ["user_id"])


def test_hourly_conversion_and_dedup(spark, odd_dir, tmp_path):
    files, inbox = _staged(odd_dir, tmp_path, parts=3)
    _deliver(files, inbox)
    hourly, ck1 = str(tmp_path / "hourly"), str(tmp_path / "ck1")
    ss.run_hourly_conversion(ss.session_stream(spark, inbox, files_per_batch=1), hourly, ck1)
    assert_same(ss.hourly_conversion(spark, hourly), duck(odd_dir, rs.STREAMING_HOURLY_CONVERSION_SQL),
                ["window_start"])
    sink, ck2 = str(tmp_path / "sink"), str(tmp_path / "ck2")
    ss.run_session_dedup(ss.session_stream(spark, inbox, files_per_batch=1), sink, ck2)
    got = spark.read.schema(ss.DEDUP_SCHEMA).parquet(sink)
    assert_same(got, duck(odd_dir, rs.STREAMING_SESSION_DEDUP_SQL), ["session_id"])


def test_persona_refresh_matches_batch_after_restart(spark, odd_dir, tmp_path):
    files, inbox = _staged(odd_dir, tmp_path, parts=3)
    state, ck = str(tmp_path / "state"), str(tmp_path / "ck")
    users, flights, hotels = (read_table(spark, odd_dir, n) for n in ("users", "flights", "hotels"))
    _deliver(files[:1], inbox)
    sp.run_persona_refresh(ss.session_stream(spark, inbox, files_per_batch=1), users, flights, hotels, state, ck)
    _deliver(files[1:], inbox)
    sp.run_persona_refresh(ss.session_stream(spark, inbox, files_per_batch=1), users, flights, hotels, state, ck)
    got = sp.current_personas(spark, state)
    assert_same(got, duck(odd_dir, rs.with_base(fs.PERSONA_ASSIGNMENT_SQL)), ["user_id"])
    assert_same(got, jobs.persona_assignment(spark, odd_dir).toPandas(), ["user_id"])
