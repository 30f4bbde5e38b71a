"""The sync that is shown when none is asked for."""

from feeds import SNAPSHOT_1, archive_rows, feed_zip, inputs
from tallyroom.plans.queries import busiest_midpoint


def test_busiest_election_with_an_accepted_snapshot(spark):
    good = feed_zip(SNAPSHOT_1)
    rows = (archive_rows([b"junk"] * 6, election="broken") + archive_rows([good, b"junk", good, good, good], election="north")
            + archive_rows([good] * 5, election="south"))
    assert busiest_midpoint(spark, inputs(spark, rows)) == ("north", 3)
    assert busiest_midpoint(spark, inputs(spark, rows[:6])) == (None, None)
