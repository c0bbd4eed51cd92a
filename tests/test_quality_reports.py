"""Quality reports against plain Python versions of their rules."""

import unicodedata
from collections import defaultdict

from bucketmerge.plans import quality
from bucketmerge.sources import read_nationalities, read_profile_updates, read_user_profiles


def _lookup(spark, folder):
    out = {}
    for r in read_nationalities(spark, folder).orderBy("nationality_id").collect():
        out.setdefault(r.nationality.lower(), r.nationality)
    return out


def test_duplicate_person_candidates(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lookup = _lookup(spark, folder)
    groups = defaultdict(set)
    for r in read_user_profiles(spark, folder).collect():
        if r.user_id is None or r.name is None or r.nationality is None:
            continue
        key = " ".join(unicodedata.normalize("NFC", r.name).lower().split())
        nat = lookup.get(r.nationality.strip().lower())
        if key and nat:
            groups[(key, nat)].add(r.user_id)
    expected = {(k, n): (len(u), min(u)) for (k, n), u in groups.items() if len(u) >= 2}
    got = {(r.name_key, r.nationality): (r.users, r.min_user_id) for r in quality.duplicate_person_candidates(spark, folder).collect()}
    assert got == expected


def test_approx_reports_within_their_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    feed = read_profile_updates(spark, folder).collect()
    per_batch = defaultdict(set)
    for r in feed:
        if r.user_id is not None:
            per_batch[r.batch_id].add(r.user_id)
    for r in quality.approx_distinct_users_per_batch(spark, folder).collect():
        true = len(per_batch.get(r.batch_id, ()))
        assert abs(r.distinct_users - true) <= 0.05 * max(true, 1)

    counts = defaultdict(set)
    for r in feed:
        if r.user_id is not None:
            counts[r.user_id].add(r.update_id)
    values = sorted(len(v) for v in counts.values())
    users = len(values)
    for r in quality.approx_updates_per_user_quantiles(spark, folder).collect():
        lo = values.index(r.updates_per_user) + 1
        hi = len(values) - values[::-1].index(r.updates_per_user)
        target = r.quantile * users
        assert lo - 0.001 * users - 1 <= target <= hi + 0.001 * users + 1


def test_approx_column_profile_close_to_exact(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {(r.table_name, r.column_name): r for r in quality.column_quality_profile(spark, folder).collect()}
    for r in quality.approx_distinct_per_column(spark, folder).collect():
        e = exact[(r.table_name, r.column_name)]
        assert (r.rows, r.nulls) == (e.rows, e.nulls)
        assert abs(r.approx_distinct - e.distinct_values) <= 0.05 * max(e.distinct_values, 1)


def test_profile_cleansing_rules(spark, data_root):
    import re

    folder = f"{data_root}/sf0.01"
    lookup = _lookup(spark, folder)
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")

    def uuid_rule(u):
        if u is None:
            return None
        u = u.strip().lower()
        if re.fullmatch(r"[0-9a-f]{32}", u):
            u = "-".join([u[:8], u[8:12], u[12:16], u[16:20], u[20:]])
        return u if pattern.match(u) else None

    def name_rule(n):
        if n is None:
            return None
        return " ".join(unicodedata.normalize("NFC", n).split()) or None

    expected = sorted(
        (
            (r.user_id, name_rule(r.name), uuid_rule(r.uuid),
             None if r.nationality is None else lookup.get(r.nationality.strip().lower()))
            for r in read_user_profiles(spark, folder).collect()
        ),
        key=repr,
    )
    got = sorted((tuple(r) for r in quality.profile_cleansing(spark, folder).collect()), key=repr)
    assert got == expected


def test_feed_lag_percentiles_against_exact_ranks(spark, data_root):
    import datetime as dt

    from bucketmerge.plans import feed_reports
    from bucketmerge.sources import read_load_batches

    folder = f"{data_root}/sf0.01"
    arrivals = {}
    for r in read_load_batches(spark, folder).collect():
        if r.batch_id not in arrivals or r.received_at < arrivals[r.batch_id]:
            arrivals[r.batch_id] = r.received_at
    messages = {(r.update_id, r.batch_id, r.changed_at) for r in read_profile_updates(spark, folder).collect()}
    lags = defaultdict(list)
    for _, batch, changed in messages:
        received = arrivals.get(batch)
        if received is None:
            continue
        micros = (received - changed) // dt.timedelta(microseconds=1)
        lags[received.date()].append(micros // 1_000_000)
    got = feed_reports.feed_lag_percentiles(spark, folder).collect()
    assert {r.day for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r.day])
        n = len(values)
        assert r.updates == n and r.max_lag_seconds == values[-1]
        for q, v in ((0.5, r.p50_lag_seconds), (0.9, r.p90_lag_seconds), (0.99, r.p99_lag_seconds)):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.001 * n - 1 <= q * n <= hi + 0.001 * n + 1


def test_approx_top_updated_users_against_exact_counts(spark, data_root):
    from collections import Counter

    folder = f"{data_root}/sf0.01"
    keys = [r.user_id for r in read_profile_updates(spark, folder).select("user_id").collect() if r.user_id is not None]
    n = len(keys)
    exact = Counter(keys)
    got = {r.user_id: r.estimated_rows for r in quality.approx_top_updated_users(spark, folder).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)
