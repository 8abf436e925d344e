"""Streams over several files, with late rows and a restart, end where the batch jobs end."""

from __future__ import annotations

import datetime as dt
import pathlib
import random

from attrsync.plans.changes import detect_changes
from attrsync.plans.profile import ProfileRules, build_profile, latest_review, unclaimed_bonus_counts
from attrsync.sources import schemas
from attrsync.sources.store import Table, work_dir
from attrsync.streaming.audit import stream_audit_append
from attrsync.streaming.bonus import GRANTS, stream_unclaimed_bonus_counts
from attrsync.streaming.expiry import COUNT_CHANGES, stream_count_changes
from attrsync.streaming.profile import StreamState, stream_account_state, stream_profile_changes
from attrsync.streaming.review import LATEST_REVIEW, stream_latest_review
from attrsync.streaming.state import file_stream
from tests import scenario as sc


def _reviews(spark):
    """Made-up reviews: many ties, NULL times and groups, late rows."""
    rnd = random.Random(7)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        user = f"ACME_{rnd.randrange(30)}" if i % 9 else f"OTHER_{i % 4}"
        when = None if i % 17 == 0 else base + dt.timedelta(days=rnd.randrange(5))
        group = None if i % 11 == 0 else rnd.choice(["watch", "cleared", "Watch", "watch "])
        email = None if i % 13 == 0 else rnd.choice(["auto", "manual"])
        rows.append((user, group, email, when))
    return spark.createDataFrame(rows, schemas.REVIEW_HISTORY)


def _write_parts(df, folder: str, parts: int) -> None:
    """Land ``df`` in ``folder`` as ``parts`` new files, as an upstream loader would."""
    for part in df.randomSplit([1.0] * parts, seed=3):
        part.coalesce(1).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_review_stream_with_restart(spark):
    reviews = _reviews(spark)
    halves = reviews.randomSplit([1.0, 1.0], seed=5)
    source = work_dir(spark, "reviews")
    state = Table(spark, work_dir(spark, "review-state"), schemas.StructType([]))
    state = state.with_schema(LATEST_REVIEW)
    checkpoint = work_dir(spark, "review-checkpoint")
    _write_parts(halves[0], source, 3)
    stream_latest_review(spark, source, "ACME", state, checkpoint, max_files_per_trigger=1)
    _write_parts(halves[1], source, 3)
    result = stream_latest_review(spark, source, "ACME", state, checkpoint, max_files_per_trigger=2)
    assert _sorted(result) == _sorted(latest_review(reviews, "ACME"))


def test_bonus_stream_with_late_claims(spark):
    bonuses = sc.sources(spark).bonuses
    source = work_dir(spark, "bonuses")
    grants = Table(spark, work_dir(spark, "grants"), schemas.StructType([]))
    grants = grants.with_schema(GRANTS)
    checkpoint = work_dir(spark, "bonus-checkpoint")
    claims = bonuses.where("is_bonus_claimed = 1")
    _write_parts(bonuses.subtract(claims), source, 2)
    stream_unclaimed_bonus_counts(spark, source, sc.AS_OF, grants, checkpoint, max_files_per_trigger=1)
    _write_parts(claims.unionByName(bonuses.limit(3)), source, 2)
    result = stream_unclaimed_bonus_counts(spark, source, sc.AS_OF, grants, checkpoint)
    assert _sorted(result) == _sorted(unclaimed_bonus_counts(bonuses, sc.AS_OF))


def test_profile_changes_from_streams(spark):
    sources = sc.sources(spark)
    reviews, bonuses = work_dir(spark, "reviews"), work_dir(spark, "bonuses")
    _write_parts(sources.reviews, reviews, 2)
    _write_parts(sources.bonuses, bonuses, 2)
    rules = ProfileRules(as_of=sc.AS_OF)
    changes = stream_profile_changes(
        spark, reviews, bonuses, sources.accounts, sources.crm, sc.snapshot(spark), rules,
        StreamState(work_dir(spark, "state")), max_files_per_trigger=1,
    )
    want = detect_changes(build_profile(sources, rules), sc.snapshot(spark))
    assert _sorted(changes) == _sorted(want)


def test_audit_stream_appends_once(spark):
    log = Table(spark, work_dir(spark, "log"), schemas.AUDIT_LOG)
    log.replace(spark.createDataFrame([], schemas.AUDIT_LOG))
    changes = Table(spark, work_dir(spark, "changes"), schemas.PROFILE)
    changes.replace(spark.createDataFrame(sc.EXPECTED_PROFILE, schemas.PROFILE).repartition(3))
    checkpoint = work_dir(spark, "audit-checkpoint")
    stream_audit_append(spark, changes, log, sc.AS_OF, checkpoint, max_files_per_trigger=1)
    result = stream_audit_append(spark, changes, log, sc.AS_OF, checkpoint)
    assert result.count() == 3
    assert {r.update_time for r in result.collect()} == {sc.AS_OF.replace(tzinfo=None)}


def _forget_last_batch(checkpoint: str) -> None:
    """Leave a checkpoint as it is when a stream stops between its append and Spark's record of the batch."""
    commits = pathlib.Path(checkpoint.removeprefix("file:")) / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


def test_streams_restart_after_a_stop_behind_the_append(spark):
    reviews, bonuses = _reviews(spark), sc.sources(spark).bonuses
    sources = {"reviews": reviews, "bonuses": bonuses}
    folders = {name: work_dir(spark, name) for name in sources}
    for name, rows in sources.items():
        _write_parts(rows, folders[name], 2)
    state, grants = Table(spark, work_dir(spark, "state"), LATEST_REVIEW), Table(spark, work_dir(spark, "grants"), GRANTS)
    checkpoints = {name: work_dir(spark, f"{name}-checkpoint") for name in sources}

    def run():
        latest = stream_latest_review(spark, folders["reviews"], "ACME", state, checkpoints["reviews"])
        counts = stream_unclaimed_bonus_counts(spark, folders["bonuses"], sc.AS_OF, grants, checkpoints["bonuses"])
        return _sorted(latest), _sorted(counts)

    want = _sorted(latest_review(reviews, "ACME")), _sorted(unclaimed_bonus_counts(bonuses, sc.AS_OF))
    assert run() == want
    for checkpoint in checkpoints.values():
        _forget_last_batch(checkpoint)
    assert run() == want


def test_one_bonus_state_answers_for_two_instants(spark):
    bonuses, source = sc.sources(spark).bonuses, work_dir(spark, "bonuses")
    _write_parts(bonuses, source, 2)
    grants, checkpoint = Table(spark, work_dir(spark, "grants"), GRANTS), work_dir(spark, "bonus-checkpoint")
    for as_of in (sc.AS_OF, sc.AS_OF + dt.timedelta(days=400), sc.AS_OF - dt.timedelta(days=30)):
        result = stream_unclaimed_bonus_counts(spark, source, as_of, grants, checkpoint)
        assert _sorted(result) == _sorted(unclaimed_bonus_counts(bonuses, as_of))


def test_audit_stream_takes_later_appends_after_a_restart(spark):
    log, changes = Table(spark, work_dir(spark, "log"), schemas.AUDIT_LOG), Table(spark, work_dir(spark, "changes"), schemas.PROFILE)
    log.replace(spark.createDataFrame([], schemas.AUDIT_LOG))
    changes.replace(spark.createDataFrame(sc.EXPECTED_PROFILE, schemas.PROFILE))
    checkpoint = work_dir(spark, "audit-checkpoint")
    assert stream_audit_append(spark, changes, log, sc.AS_OF, checkpoint).count() == 3
    changes.append(spark.createDataFrame(sc.SNAPSHOT, schemas.PROFILE))
    assert stream_audit_append(spark, changes, log, sc.AS_OF, checkpoint).count() == 6
    assert stream_audit_append(spark, changes, log, sc.AS_OF, checkpoint).count() == 6


def test_state_compaction_between_batches_changes_nothing(spark):
    data = {"reviews": _reviews(spark), "bonuses": sc.sources(spark).bonuses}
    state, rules, folders = StreamState(work_dir(spark, "state")), ProfileRules(as_of=sc.AS_OF), [work_dir(spark, name) for name in data]
    parts = [rows.randomSplit([1.0] * 3, seed=9) for rows in data.values()]
    for arrived in zip(*parts):
        for rows, folder in zip(arrived, folders):
            rows.coalesce(1).write.mode("append").parquet(folder)
        stream_account_state(spark, *folders, rules, state)
        state.compact(spark)
        assert len(state.grants(spark).live_commits()) == len(state.reviews(spark).live_commits()) == 1
    for as_of in (sc.AS_OF, sc.AS_OF + dt.timedelta(days=10)):
        result = stream_account_state(spark, *folders, ProfileRules(as_of=as_of), state)
        want = latest_review(data["reviews"], "ACME").join(unclaimed_bonus_counts(data["bonuses"], as_of), "username", "full")
        assert _sorted(result) == _sorted(want)


def test_counts_change_as_time_passes(spark):
    """Made-up grants whose claims and bounds end at different hours; the clock stops and goes on."""
    rnd = random.Random(11)
    start = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)

    def bound(hour: int) -> str:
        return f"{start + dt.timedelta(hours=hour):%Y-%m-%d %H:%M:%S}"

    rows = [(f"ACME_{rnd.randrange(6)}", rnd.choice(["t", None]), bound(rnd.randrange(-3, 9)), rnd.choice([bound(rnd.randrange(14)), "n/a"]),
             rnd.choice([0, 0, 1, None]), start) for _ in range(120)]
    bonuses, source, ticks = spark.createDataFrame(rows, schemas.BONUS_LEDGER), work_dir(spark, "bonuses"), work_dir(spark, "ticks")
    _write_parts(bonuses, source, 2)
    state, checkpoint = StreamState(work_dir(spark, "state")), work_dir(spark, "clock")
    stream_unclaimed_bonus_counts(spark, source, sc.AS_OF, state.grants(spark), state.bonus_checkpoint)
    changes, instants = Table(spark, work_dir(spark, "changes"), COUNT_CHANGES), [start + dt.timedelta(hours=h) for h in range(12)]
    for part in (instants[:5], instants[5:6], instants[6:]):
        spark.createDataFrame([(t,) for t in part], "instant timestamp").coalesce(1).write.mode("append").parquet(ticks)
        got = stream_count_changes(spark, file_stream(spark, ticks, "instant timestamp"), state.grants(spark), changes, checkpoint)
        _forget_last_batch(checkpoint)
    want, before = [], {}
    for instant in instants:
        now = {r.username: r[1] for r in unclaimed_bonus_counts(bonuses, instant).collect()}
        for user in {*now, *before}:
            if now.get(user, 0) != before.get(user, 0):
                want.append((user, instant.replace(tzinfo=None), now.get(user, 0)))
        before = now
    assert _sorted(got) == sorted(want, key=repr)
