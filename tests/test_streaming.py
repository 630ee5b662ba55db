"""Stream jobs: restart without loss or duplicates, stable sampling, late
statuses in event-time windows, and stream results equal to batch ones."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tagwise.operators import corpus as cp
from tagwise.operators import topic_model as tm
from tagwise.sources import payloads
from tagwise.sources import posts as posts_source
from tagwise.sources.tables import read_table
from tagwise.streaming import jobs, runs, stream_sql, totals
from tagwise.streaming import statuses as st

from conftest import assert_same_rows, data_dir, duck


def _split_into_files(spark, lines, folder, parts):
    """Write ``lines`` as ``parts`` Parquet files in line_id order."""
    bounds = lines.agg(F.min("line_id"), F.max("line_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = lines.where((F.col("line_id") >= lo + i * step) & (F.col("line_id") < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))


def test_ingest_restart_and_replay(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    source = os.path.join(base, "source")
    staged = os.path.join(base, "staged")
    lines = read_table(spark, data_dir("sf0.001"), "status_stream")
    _split_into_files(spark, lines, staged, 3)
    os.makedirs(source)
    archive, rejects, cp = (os.path.join(base, n) for n in ("archive", "rejects", "cp"))

    def run():
        runs.run_to_end(
            jobs.ingest(spark, source + "/*", archive, rejects, cp, max_files_per_trigger=1)
        )

    # First run sees one file, then the query stops.
    os.rename(os.path.join(staged, "part-0"), os.path.join(source, "part-0"))
    run()
    # More files arrive; the restarted query resumes from its checkpoint.
    for i in (1, 2):
        os.rename(os.path.join(staged, f"part-{i}"), os.path.join(source, f"part-{i}"))
    run()
    # Forget the last commit, as after a crash before it was recorded: the
    # batch is replayed and its output folder replaced, not appended to.
    commits = os.path.join(cp, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()

    got = spark.read.parquet(archive)
    assert got.count() == got.select("line_id").distinct().count()
    expected = payloads.statuses(lines)
    assert sorted(got.select("line_id").collect()) == sorted(expected.select("line_id").collect())
    bad = spark.read.parquet(rejects)
    assert bad.count() == lines.count() - expected.count()
    assert bad.select("line_id").distinct().count() == bad.count()


def test_sample_is_stable_and_within_bounds(spark):
    path = data_dir("sf0.01")
    a = jobs.stream_sample(spark, path)
    b = jobs.stream_sample(spark, path)
    assert sorted(a.collect()) == sorted(b.collect())
    n = st.status_texts(read_table(spark, path, "status_stream")).count()
    k = a.count()
    assert a.select("line_id").distinct().count() == k
    assert abs(k - 0.25 * n) <= 5 * math.sqrt(0.1875 * n) + 1


def _status(i, created, text):
    # A made-up status line for the test.
    return json.dumps(
        {
            "created_at": created.strftime("%a %b %d %H:%M:%S +0000 %Y"),
            "id": i,
            "id_str": str(i),
            "text": text,
            "lang": "en",
            "user": {"id": 1, "id_str": "1", "screen_name": "someone"},
        }
    )


def test_event_time_windows_drop_late_statuses(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)
    batches = [
        [(10, "#AI learns quickly"), (59, "#ai #movie great plot"), (60, "#ai second window")],
        [(300, "#ai clock moves")],
        [(301, "#ai clock again")],
        [(30, "#ai arrives late")],
    ]
    base = tempfile.mkdtemp(prefix="event-time-")
    line = 0
    for b, rows in enumerate(batches):
        data = []
        for sec, text in rows:
            line += 1
            created = t0 + dt.timedelta(seconds=sec)
            data.append((line, t0 + dt.timedelta(hours=1, seconds=line), _status(line, created, text)))
        spark.createDataFrame(data, "line_id long, arrived_at timestamp, value string").coalesce(
            1
        ).write.parquet(os.path.join(base, "status_stream.parquet", f"batch-{b}"))
    minute = dt.timedelta(minutes=1)
    want = {
        (t0, "#ai"): ["learns", "quickly", "movie", "great"],
        (t0, "#movie"): ["movie", "great"],
        (t0 + minute, "#ai"): ["second", "window"],
        (t0 + 5 * minute, "#ai"): ["clock", "moves", "clock", "again"],
    }
    lines = spark.read.option("recursiveFileLookup", True).parquet(base)
    in_one = st.event_time_tag_words(st.status_texts(lines))
    assert {(r["window_start"], r["tag"]): r["words"] for r in in_one.collect()} == want
    # File by file, the last ones first and with a stop after each.
    folder = os.path.join(base, "windows")
    os.makedirs(os.path.join(base, "moved"))
    for b in (3, 1, 0, 2):
        name = f"batch-{b}"
        os.rename(os.path.join(base, "status_stream.parquet", name), os.path.join(base, "moved", name))
        stream = runs.read_status_stream(spark, os.path.join(base, "moved") + "/*")
        stored = jobs._folders(st.status_texts(stream), folder)
    found = st.event_time_tag_words(stored).collect()
    assert {(r["window_start"], r["tag"]): r["words"] for r in found} == want


def test_event_time_windows_lack_only_late_statuses(spark):
    path = data_dir("sf0.001")
    found = {(r["window_start"], r["tag"]) for r in jobs.stream_event_time_windows(spark, path).collect()}
    statuses = st.status_texts(read_table(spark, path, "status_stream")).where("created_at is not null").collect()
    newest, expected = {}, set()
    for row in statuses:
        second = row["arrived_at"].replace(microsecond=0)
        newest[second] = max(newest.get(second, row["created_at"]), min(row["created_at"], row["arrived_at"]))
    for row in statuses:
        earlier = [clock for second, clock in newest.items() if second < row["arrived_at"].replace(microsecond=0)]
        start = min(row["created_at"], row["arrived_at"]).replace(second=0, microsecond=0)
        if not earlier or start + dt.timedelta(minutes=2) > max(earlier):
            raw = " ".join(re.findall(r"#\w+", row["text"]))
            expected |= {(start, k) for k in re.sub("[^#_a-z]", " ", raw.lower()).split(" ") if re.fullmatch("#[a-z_]+", k)}
    assert found == expected


def test_window_counts_stream_equals_batch(spark):
    path = data_dir("sf0.001")
    streamed = jobs.stream_tag_word_counts(spark, path)
    batch = st.window_tag_word_counts(st.status_texts(read_table(spark, path, "status_stream")))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_live_ingest_stops_gracefully_and_resumes(spark):
    base = tempfile.mkdtemp(prefix="live-")
    source = os.path.join(base, "source")
    lines = read_table(spark, data_dir("sf0.001"), "status_stream")
    _split_into_files(spark, lines, source, 2)
    archive, rejects, cp = (os.path.join(base, n) for n in ("archive", "rejects", "cp"))
    live = jobs.ingest(spark, source + "/*", archive, rejects, cp, live=True, max_files_per_trigger=1)
    runs.run_for(live, 12)
    runs.run_to_end(jobs.ingest(spark, source + "/*", archive, rejects, cp))
    got = spark.read.parquet(archive)
    assert got.count() == got.select("line_id").distinct().count()
    assert got.count() == payloads.statuses(lines).count()


def _brute_force_windows(lines):
    """The live tag view recomputed in plain Python from the raw lines."""
    import hashlib
    import re
    from collections import defaultdict

    def u(key):
        return (int(hashlib.md5(key.encode()).hexdigest()[:8], 16) + 0.5) / 2**32

    rows = defaultdict(list)
    for line_id, arrived, value in sorted(lines, key=lambda r: (r[1], r[0])):
        try:
            doc = json.loads(value)
        except ValueError:
            continue
        if not isinstance(doc, dict) or "delete" in doc or "limit" in doc:
            continue
        text = doc.get("text")
        if not isinstance(text, str) or u(f"42:sample:{line_id}") >= 0.25:
            continue
        raw = " ".join(re.findall(r"#\w+", text))
        pieces = re.sub(r"[^#_a-z]", " ", raw.lower()).split(" ")
        keys = [p for p in pieces if re.fullmatch(r"#[a-z_]+", p)]
        stripped = re.sub(r"@\S+", "", re.sub(r"http\S+", "", text))
        words = [w for w in re.findall(r"[a-z_]+", stripped.lower()) if len(w) >= 5]
        start = arrived.replace(second=0, microsecond=0)
        for key in keys:
            rows[(start, key)].extend(words)
    return dict(rows)


def test_tag_word_windows_match_brute_force(spark):
    path = data_dir("sf0.001")
    got = {(r["window_start"], r["tag"]): r["words"] for r in jobs.stream_tag_word_windows(spark, path).collect()}
    lines = [(r["line_id"], r["arrived_at"], r["value"]) for r in read_table(spark, path, "status_stream").collect()]
    assert got == _brute_force_windows(lines)


def test_window_totals_survive_late_files_and_a_restart(spark):
    base = tempfile.mkdtemp(prefix="window-totals-")
    source, staged = os.path.join(base, "source"), os.path.join(base, "staged")
    lines = read_table(spark, data_dir("sf0.001"), "status_stream")
    _split_into_files(spark, lines, staged, 3)
    os.makedirs(source)

    def summarize(rows):
        return st.window_tag_word_counts(st.status_texts(rows))

    for part in (2, 0, 1):  # the newest lines come first
        os.rename(os.path.join(staged, f"part-{part}"), os.path.join(source, f"part-{part}"))
        stream = runs.read_status_stream(spark, source + "/*", max_files_per_trigger=1)
        found = jobs.window_totals(stream, summarize, "n", os.path.join(base, "totals"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, summarize(lines).collect()))


def _forget_last_commit(checkpoint):
    """Put a checkpoint in the state of a crash before the last batch was noted."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return last


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tag_view_matches_result_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(jobs.live_tag_view(spark, path), duck(path), stream_sql.TAG_VIEW)


def test_tag_view_survives_stops_at_any_point(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="tag-view-")
    source, staged, view = (os.path.join(base, name) for name in ("source", "staged", "view"))
    path = data_dir("sf0.001")
    _split_into_files(spark, read_table(spark, path, "status_stream"), staged, 5)
    os.makedirs(source)
    monkeypatch.setattr(totals, "FAN_IN", 2)  # merge parts after every other batch
    publish = totals._publish

    def run(part=None):
        if part is not None:
            os.rename(os.path.join(staged, f"part-{part}"), os.path.join(source, f"part-{part}"))
        runs.run_to_end(jobs.run_tag_view(spark, source + "/*", view, live=False))

    run(3)  # the newest lines do not come last
    run(0)
    # A crash after the view was published, before the stream noted the batch.
    _forget_last_commit(os.path.join(view, "checkpoint"))
    run(4)
    # A crash after a part was written, before it was published.
    before = sorted(jobs.read_tag_view(spark, view).collect())

    def stop(*_):
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(totals, "_publish", stop)
    with pytest.raises(Exception, match="stopped by the test"):
        run(1)
    assert sorted(jobs.read_tag_view(spark, view).collect()) == before
    monkeypatch.setattr(totals, "_publish", publish)
    run()
    run(2)
    assert_same_rows(jobs.read_tag_view(spark, view), duck(path), stream_sql.TAG_VIEW)
    # Merging left fewer parts than there were batches.
    versions = totals._versions(spark, f"{view}/table")
    assert len(totals._parts(spark, f"{view}/table", versions[-1])) < len(versions) == 5


def test_a_live_view_stops_gracefully_and_a_backlog_runs_in_several_batches(spark):
    base = tempfile.mkdtemp(prefix="live-view-")
    path = data_dir("sf0.001")
    _split_into_files(spark, read_table(spark, path, "status_stream"), os.path.join(base, "source"), 3)
    view = os.path.join(base, "view")
    runs.run_for(jobs.run_tag_view(spark, base + "/source/*", view), 8)
    runs.run_to_end(jobs.run_tag_view(spark, base + "/source/*", view, live=False))
    assert_same_rows(jobs.read_tag_view(spark, view), duck(path), stream_sql.TAG_VIEW)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_corpus_matches_result_sql(spark, folder):
    merged = jobs.merge_stream_into_corpus(spark, data_dir(folder))
    assert_same_rows(merged, duck(data_dir(folder)), stream_sql.MERGED_CORPUS)


def test_merging_honours_notices_and_changes_nothing_when_repeated(spark):
    t0 = dt.datetime(2024, 1, 1)
    values = [  # made-up lines; statuses 1 to 5 and notices about 2, 7 and nothing
        (5, _status(1, t0, "second delivery")), (4, _status(1, t0, "first delivery")),
        (6, _status(2, t0, "withdrawn")), (1, '{"delete": {"status": {"id": 2}}}'), (2, '{"delete": {"status": {"id": 7}}}'),
        (3, '{"delete": {"status": {"id": "8"}}}'), (7, _status(8, t0, "posted before")), (8, '{"id": 9, "text": "no author"}'),
        (9, '{"id": "3", "text": "a", "user": {"id_str": "1"}}'), (10, '{"id": 4.5, "text": "a", "user": {"id_str": "1"}}'),
        (11, '{"id": 5, "text": "cut…", "extended": {"full_text": "cut off"}, "created_at": "today", "user": {"id_str": "1"}}'),
    ]
    lines = spark.createDataFrame([(i, t0, v) for i, v in values], "line_id long, arrived_at timestamp, value string")
    posts = spark.createDataFrame(
        [(7, "1", t0, "en", "gone"), (8, "1", t0, "en", "kept"), (8, "1", t0, "en", "kept"), (5, None, t0, "en", "no author")],
        "post_id long, user_id string, ts timestamp, lang string, text string",
    )
    merged = posts_source.merge_stream(posts, lines)
    want = [(1, "1", t0, "en", "first delivery"), (5, "1", None, None, "cut off"), (8, "1", t0, "en", "kept")]
    assert sorted(map(tuple, merged.collect())) == want
    again = posts_source.merge_stream(merged, lines.orderBy("value"))
    assert sorted(map(tuple, again.collect())) == want


def test_refits_go_on_from_the_last_version(spark):
    base = tempfile.mkdtemp(prefix="refits-")
    lines = read_table(spark, data_dir("sf0.001"), "status_stream")
    _split_into_files(spark, lines, os.path.join(base, "source"), 3)
    folder, cfg = os.path.join(base, "refits"), tm.TopicModelConfig(topics=3, sweeps=2, top_tags=4)

    def run():
        runs.run_to_end(jobs.refresh_model(spark, base + "/source/*", folder, cfg, max_files_per_trigger=1))
        return sorted(map(tuple, jobs.model_versions(spark, folder).collect()))

    versions = run()
    assert {row[:3] for row in versions} == {(v, t, r) for v in range(3) for t in range(3) for r in range(1, 5)}
    # Each state holds every tag of the statuses so far, each status once.
    statuses = payloads.statuses(lines).select(F.col("status_id").alias("post_id"), "user_id", "text")
    tags = cp.tag_occurrences(cp.tagged_posts(statuses.dropDuplicates(["post_id"]))).count()
    states = spark.read.parquet(f"{folder}/states").groupBy("batch_id").count().orderBy("batch_id").collect()
    sizes = [row["count"] for row in states]
    assert sizes == sorted(set(sizes)) and sizes[-1] == tags
    # A replayed refit starts from the version before it and gives the same model.
    _forget_last_commit(os.path.join(folder, "checkpoint"))
    assert run() == versions
