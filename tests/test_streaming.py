"""Streams over files cut from a table give the batch result, across restarts and replays."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from helpers import rows_of
from zonedispatch.operators import keyed
from zonedispatch.plans import changes, requests
from zonedispatch.schemas import TABLES
from zonedispatch.sources.tables import read_table
from zonedispatch.streaming import changes as stream_changes
from zonedispatch.streaming import counts, ingest
from zonedispatch.streaming.sources import table_stream


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _chunks(folder, name, pieces, replay_from=None):
    """Cuts a table into files in seq order; optionally re-sends an earlier slice at the end."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet")).sort_by("seq")
    size = -(-table.num_rows // pieces)
    parts = [table.slice(i * size, size) for i in range(pieces)]
    if replay_from is not None:
        parts.append(parts[replay_from].slice(0, 50))
    return parts


def _write(src, parts, start):
    """Writes files that a file stream picks up in seq order (it orders by modification time)."""
    for i, part in enumerate(parts):
        path = os.path.join(src, f"part-{start + i:04d}.parquet")
        pq.write_table(part, path)
        stamp = 1_700_000_000 + 10 * (start + i)
        os.utime(path, (stamp, stamp))


def _drop_last_commit(checkpoint):
    """Simulates a crash after a batch ran but before the engine recorded it as done."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_ingest_stream_with_restart_equals_batch(spark, folder):
    run = tempfile.mkdtemp(prefix="ingest-")
    src, out, ck = (os.path.join(run, d) for d in ("src", "out", "ck"))
    os.makedirs(src)
    parts = _chunks(folder, "api_requests", 5, replay_from=1)
    _write(src, parts[:2], 0)
    stream = lambda: table_stream(spark, src, "api_requests", glob="*.parquet", max_files_per_trigger=1)
    ingest.start_ingest(stream(), out, ck).awaitTermination()
    _write(src, parts[2:], 2)
    ingest.start_ingest(stream(), out, ck).awaitTermination()
    got = ingest.ingest_outcomes(spark, out)
    want = requests.ingest_requests(spark, folder)
    assert rows_of(got) == rows_of(want)
    assert got.count() == got.select("seq").distinct().count()
    rejected = ingest.quarantine(spark, out)
    assert rows_of(rejected) == rows_of(requests.json_rejects(spark, folder))


def test_hourly_counts_with_restart_and_rerun(spark, folder):
    run = tempfile.mkdtemp(prefix="counts-")
    src, out, ck = (os.path.join(run, d) for d in ("src", "out", "ck"))
    os.makedirs(src)
    parts = _chunks(folder, "api_requests", 4, replay_from=0)
    _write(src, parts[:2], 0)
    stream = lambda: table_stream(spark, src, "api_requests", glob="*.parquet", max_files_per_trigger=1)
    counts.start_counts(stream(), out, ck).awaitTermination()
    _drop_last_commit(ck)
    _write(src, parts[2:], 2)
    counts.start_counts(stream(), out, ck).awaitTermination()
    got = counts.latest_counts(spark, out)
    want = counts.hourly_counts(read_table(spark, folder, "api_requests"))
    assert rows_of(got) == rows_of(want.select(*got.columns))


def _by_insert(df, key):
    """Rows keyed by stored id, with inserted rows keyed by their insert seq instead (their ids are open)."""
    rows = {}
    for r in df.collect():
        d = r.asDict()
        ident = ("insert", d.pop("insert_seq")) if r.insert_seq is not None else ("stored", d[key])
        if ident[0] == "insert":
            d.pop(key)
        rows[ident] = d
    return rows


def test_apply_stream_equals_batch_any_cut(spark, folder):
    want_c = _by_insert(changes.apply_courier_feed(spark, folder), "courier_id")
    want_o = _by_insert(changes.apply_order_feed(spark, folder), "order_id")
    couriers = read_table(spark, folder, "couriers")
    orders = read_table(spark, folder, "delivery_orders")
    floor = read_table(spark, folder, "assignments").select("order_id")
    for pieces in (3, 7):
        run = tempfile.mkdtemp(prefix="apply-")
        results = []
        for name, base, key, fields, want in (
            ("courier_feed", couriers, "courier_id", changes.COURIER_FIELDS, want_c),
            ("order_feed", orders, "order_id", changes.ORDER_FIELDS, want_o),
        ):
            src, state, ck = (os.path.join(run, name, d) for d in ("src", "state", "ck"))
            os.makedirs(src)
            parts = _chunks(folder, name, pieces, replay_from=0)
            stream = lambda: table_stream(spark, src, name, glob="*.parquet", max_files_per_trigger=1)
            extra = {"floor": floor} if key == "order_id" else {}
            _write(src, parts[:2], 0)
            stream_changes.start_apply(spark, stream(), base, key, fields, state, ck, **extra).awaitTermination()
            _drop_last_commit(ck)
            stream_changes.compact(spark, state, key, fields)
            _write(src, parts[2:], 2)
            stream_changes.start_apply(spark, stream(), base, key, fields, state, ck, **extra).awaitTermination()
            got = stream_changes.current_table(spark, state, base, key, fields)
            ids = [r[0] for r in got.select(key).collect()]
            assert len(ids) == len(set(ids))
            inserted = got.where("insert_seq IS NOT NULL").orderBy("insert_seq").select(key).collect()
            assert [r[0] for r in inserted] == sorted(r[0] for r in inserted)
            results.append(_by_insert(got, key) == want)
        assert results == [True, True]


def test_batches_write_their_own_changes_only(spark, tmp_path):
    src, state, ck = (str(tmp_path / d) for d in ("src", "state", "ck"))
    os.makedirs(src)
    base = spark.range(5000).selectExpr("id AS courier_id", "'x' AS name", "'N' AS zone", "true AS is_available")
    requests = [(10, "patch", 3, "a", None, None), (11, "patch", 3, None, "S", None), (12, "delete", 4, None, None, None),
                (13, "insert", 0, "new", "E", True), (14, "patch", 9999, "nobody", None, None), (15, "patch", 3, "b", None, None)]
    feed = spark.createDataFrame(requests, "seq long, op string, courier_id long, name string, zone string, is_available boolean")
    feed = feed.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS sent_at").toArrow()
    _write(src, [feed.slice(0, 4), feed.slice(4, 2), feed.slice(0, 1)], 0)
    args = ("courier_id", changes.COURIER_FIELDS)
    stream = table_stream(spark, src, "courier_feed", glob="*.parquet", max_files_per_trigger=1)
    stream_changes.start_apply(spark, stream, base, *args, state, ck, origin=12).awaitTermination()
    sets = stream_changes.change_sets(spark, state)
    written = [tuple(spark.read.parquet(f"{sets[b]}/{t}").count() for t in ("changes", "inserts")) for b in range(3)]
    assert written == [(2, 1), (2, 0), (1, 0)]

    def changed():
        return rows_of(stream_changes.current_table(spark, state, base, *args).where("name != 'x' OR zone != 'N'"))

    want = [(3, None, "b", "S", True), (5000, 13, "new", "E", True)]
    assert changed() == want
    stream_changes.compact(spark, state, *args)
    assert list(stream_changes.change_sets(spark, state)) == [2]
    assert changed() == want and stream_changes.current_table(spark, state, base, *args).count() == 5000
