"""Tests for vulnerability history and reconciliation against a pure-Python replay of snapshots and updates."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from patchloom.jobs.timeline import (
    build_state_history,
    update_reconciliation,
    vulnerabilities_as_of,
    vulnerability_history,
)
from tests.builders import (
    at,
    to_multiset,
    make_bulletin,
    entry,
    make_remediation,
    make_input_df,
    stored_rows,
    update,
    write_tables,
)


def generate_bulletins_and_updates():
    """Generate data with few distinct CVEs, states and timestamps, so ties, withdrawals and state reversions are common."""
    rng = Random(11)

    def make_random_entry(cve):
        fixes = [
            make_remediation(name)
            for name in rng.choice(
                [[], [""], ["b", "a", "a", None], ["a", "b"], ["a; b"]]
            )
        ]
        return entry(cve, score=rng.choice([5.0, 5.0, None]), Remediations=fixes)

    bulletins, updates = [], []
    for doc_id in rng.sample(range(100), 40):
        entries = [
            make_random_entry(cve)
            for cve in rng.choices([*"ABC", None], k=rng.randrange(6))
        ]
        bulletins.append(
            make_bulletin(
                doc_id, entries or None, rng.randrange(2), hours=2 * rng.randrange(20)
            )
        )
    for update_id in rng.sample(range(1000), 200):
        cve, change_type = rng.choice([*"ABCD", None]), rng.choice(
            ["upsert", "upsert", "withdraw"]
        )
        message = update(
            update_id,
            cve,
            rng.randrange(-3, 44),
            feed_id=rng.randrange(3),
            change_type=change_type,
        )
        overrides = {"published_at": None} if rng.random() < 0.05 else {}
        updates.append(
            {
                **message,
                **overrides,
                "entry": make_random_entry(cve) if rng.random() < 0.9 else None,
            }
        )
    return bulletins, updates + updates[:20]


def get_entry_state(vuln):
    vuln = vuln or {"CVSSScoreSets": [{"BaseScore": None}], "Remediations": []}
    fixes = {record["Description"]["Value"] for record in vuln["Remediations"]} - {None}
    return vuln["CVSSScoreSets"][0]["BaseScore"], tuple(sorted(fixes))


def get_snapshot_states(snapshot):
    return {
        vuln["CVE"]: get_entry_state(vuln)
        for vuln in snapshot["vulnerability"] or []
        if vuln["CVE"]
    }


def get_update_state(message):
    return (
        None
        if message["change_type"] == "withdraw"
        else get_entry_state(message["entry"])
    )


def group_by_feed(bulletins, updates):
    for feed_id in range(3):
        snapshots = [row for row in bulletins if row["feed_id"] == feed_id]
        valid_updates = [
            row
            for row in updates
            if row["feed_id"] == feed_id and row["cve"] and row["published_at"]
        ]
        snapshots.sort(key=lambda row: (row["fetched_at"], row["doc_id"]))
        yield feed_id, snapshots, sorted(
            valid_updates, key=lambda row: (row["published_at"], row["update_id"])
        )


def compute_expected_history(bulletins, updates):
    for feed_id, snapshots, messages in group_by_feed(bulletins, updates):
        events = defaultdict(dict)
        for message in messages:
            events[message["cve"]][message["published_at"]] = (
                None,
                message["update_id"],
                get_update_state(message),
            )
        for cve in "ABCD":
            events[cve] |= {
                row["fetched_at"]: (
                    row["doc_id"],
                    None,
                    get_snapshot_states(row).get(cve),
                )
                for row in snapshots
            }
            changes = [(None, None, None)]
            for event_time, (*ids, state) in sorted(events[cve].items()):
                formatted_state = state and (
                    state[0],
                    "; ".join(state[1]) if state[1] else None,
                )
                changes += [(event_time, ids, formatted_state)] * (
                    formatted_state != changes[-1][2]
                )
            for (valid_from, ids, formatted_state), (valid_to, *_) in pairwise(
                [*changes, (None,)]
            ):
                if formatted_state:
                    yield feed_id, "2022-Apr", cve, valid_from, valid_to, *ids, None, *formatted_state


def compute_expected_reconciliation(bulletins, updates):
    for feed_id, snapshots, messages in group_by_feed(bulletins, updates):
        for previous, current in pairwise(snapshots):
            start, end = previous["fetched_at"], current["fetched_at"]
            latest_updates = {
                row["cve"]: row
                for row in messages
                if start < row["published_at"] <= end
            }
            for cve in "ABCD":
                key = current["doc_id"], cve, feed_id, "2022-Apr"
                before = get_snapshot_states(previous).get(cve)
                after = get_snapshot_states(current).get(cve)
                if message := latest_updates.get(cve):
                    mismatch_status = (
                        "not_applied" if after == before else "conflicting"
                    )
                    yield *key, message["update_id"], (
                        "confirmed"
                        if after == get_update_state(message)
                        else mismatch_status
                    )
                elif after != before:
                    yield *key, None, "unannounced"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    bulletins, updates = generate_bulletins_and_updates()
    return write_tables(
        tmp_path_factory.mktemp("traffic"), bulletins=bulletins, vuln_updates=updates
    )


def test_history_matches_replay_and_supports_point_in_time_queries(
    spark, many_partitions, data_dir, tmp_path
):
    expected_history = list(compute_expected_history(*generate_bulletins_and_updates()))
    assert to_multiset(
        vulnerability_history(spark, data_dir, str(tmp_path))
    ) == Counter(expected_history)
    for as_of in map(at, (-9, 10, 10.5, 99)):
        active_rows = Counter(
            row
            for row in expected_history
            if row[3] <= as_of and (row[4] is None or as_of < row[4])
        )
        assert (
            to_multiset(
                vulnerabilities_as_of(spark, str(tmp_path), as_of.replace(tzinfo=None))
            )
            == active_rows
        )
    assert to_multiset(vulnerabilities_as_of(spark, str(tmp_path))) == active_rows


def test_reconciliation_matches_diff_of_consecutive_snapshots(
    spark, many_partitions, data_dir
):
    expected = Counter(
        compute_expected_reconciliation(*generate_bulletins_and_updates())
    )
    assert (
        to_multiset(update_reconciliation(spark, data_dir)) == expected
        and len({row[-1] for row in expected}) == 4
    )


def test_removal_detection_does_not_cross_join_bulletins_and_cves(spark):
    archive_df = make_input_df(
        spark,
        "bulletins",
        [make_bulletin(i, [entry(f"C{i}")], hours=i) for i in range(300)],
    )
    with stored_rows() as stored_row_counts:
        history_df = build_state_history(
            archive_df, make_input_df(spark, "vuln_updates", [])
        )
    assert to_multiset(history_df, "doc_id", "valid_to") == Counter(
        enumerate([*map(at, range(1, 300)), None])
    )
    assert max(stored_row_counts) < 600
