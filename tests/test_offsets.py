"""Consumer-group offsets on hand-made commit logs."""

import datetime as dt

from viewlake.operators import offsets

D = dt.datetime(2026, 2, 1)


def test_commit_resets_across_day_boundaries(spark):
    h = dt.timedelta(hours=1)
    day = dt.timedelta(days=1)
    rows = [
        ("g", 0, 10, D + 1 * h), ("g", 0, 20, D + 2 * h),
        # First commit of the next day moves back: compared with the last commit of the day before.
        ("g", 0, 15, D + day + 1 * h), ("g", 0, 30, D + day + 2 * h),
        # A day without commits in between; the first commit after it moves back again.
        ("g", 0, 25, D + 3 * day), ("g", 0, 5, D + 3 * day + h),
        ("g", 1, 7, D + 3 * day), ("h", 0, 1, D + day),
    ]
    commits = spark.createDataFrame(rows, "group_id string, partition int, next_offset long, committed_at timestamp")
    got = {(r["group_id"], r["partition"], r["committed_at"], r["previous_offset"], r["next_offset"], r["rewind"])
           for r in offsets.commit_resets(commits).collect()}
    assert got == {("g", 0, D + day + h, 20, 15, 5), ("g", 0, D + 3 * day, 30, 25, 5),
                   ("g", 0, D + 3 * day + h, 25, 5, 20)}
