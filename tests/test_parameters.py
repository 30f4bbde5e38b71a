import pytest

from tallyroom.plans.queries import results_as_of_sync
from tallyroom.plans.stored import snapshot_replay


@pytest.mark.parametrize("query", [results_as_of_sync, snapshot_replay])
@pytest.mark.parametrize("given", [{"election": "any"}, {"sync": 3}])
def test_election_and_sync_belong_together(query, given):
    with pytest.raises(ValueError, match="both"):
        query(None, "unread", **given)
