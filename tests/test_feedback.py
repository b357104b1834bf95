"""Test feedback on served feeds against a pure-Python reference for read attribution."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from manchete.serving.feedback import compute_feedback
from tests import made_up


def reference_feedback(
    served: list[dict], requests: list[dict], reads: list[dict]
) -> list[tuple]:
    requests_by_id = {req["request_id"]: req for req in requests}
    impressions = defaultdict(list)
    attributed = defaultdict(list)
    for row in served:
        req = requests_by_id[row["request_id"]]
        impressions[req["user_id"], row["id"]].append(
            (req["requested_at"], row["request_id"], row["rank"])
        )
    for read in reads:
        if read["user_id"] is not None and read["read_at"] is not None:
            window_start = read["read_at"] - timedelta(minutes=30)
            matches = [
                imp
                for imp in impressions[read["user_id"], read["page"]]
                if window_start <= imp[0] < read["read_at"]
            ]
            if matches:
                attributed[max(matches)[1:]].append(read["read_at"])
    feedback_rows = []
    for row in served:
        req, read_times = requests_by_id[row["request_id"]], attributed.get(
            (row["request_id"], row["rank"]), []
        )
        is_passed_over = any(
            request_id == row["request_id"] and rank > row["rank"]
            for request_id, rank in attributed
        )
        outcome = (
            "untracked"
            if req["user_id"] is None
            else "read" if read_times else "passed_over" if is_passed_over else "unread"
        )
        impression_fields = (
            row["request_id"],
            req["endpoint"],
            req["user_id"],
            row["rank"],
            row["id"],
        )
        feedback_rows.append(
            (
                *impression_fields,
                outcome,
                len(read_times),
                min(read_times, default=None),
            )
        )
    return sorted(feedback_rows)


def rows_of(table) -> list[dict]:
    return table.toArrow().to_pylist()


def test_attribution_matches_reference_with_ties_window_boundaries_and_skew(spark):
    rng = random.Random(1)
    user_ids = ["busy"] * 20 + [None, "", *(f"reader{i}" for i in range(20))]
    timestamps = [
        made_up.EXPORTED_AT + timedelta(minutes=15 * step, microseconds=step % 3)
        for step in range(-9, 30)
    ]
    requests = [
        (request_id, "user", rng.choice(user_ids), rng.choice(timestamps))
        for request_id in range(400)
    ]
    served = [
        (request_id, *entry)
        for request_id in range(400)
        for entry in enumerate(rng.sample("abcde", 3), 1)
    ]
    read_times = [None, *timestamps, *(ts + timedelta(minutes=30) for ts in timestamps)]
    reads = [
        (rng.choice(user_ids), rng.choice([*"abcx", None]), rng.choice(read_times))
        for _ in range(900)
    ]
    tables = (
        spark.createDataFrame(served, "request_id long, rank long, id string"),
        spark.createDataFrame(
            requests,
            "request_id long, endpoint string, user_id string, requested_at timestamp",
        ),
        spark.createDataFrame(reads, "user_id string, page string, read_at timestamp"),
    )
    actual = sorted(tuple(row.values()) for row in rows_of(compute_feedback(*tables)))
    assert actual == reference_feedback(*map(rows_of, tables))
    assert {row[5] for row in actual} == {"untracked", "read", "passed_over", "unread"}
