"""Settings shared by the jobs: area words, party buckets and vote types."""

from __future__ import annotations

from dataclasses import dataclass

# Area words a feed may use; the container element is the word plus "s".
AREA_WORDS = ("district", "ward")
DEFAULT_AREA_WORD = "district"

# The member of a snapshot archive that holds the feed document.
FEED_MEMBER = "publicResults.xml"

# Vote types: (vote_type, type, description), seeded when the table is created.
VOTE_TYPES = (
    (1, "primary", "primary votes for polling place"),
    (2, "tcp", "two candidate preferred for polling place"),
)


@dataclass(frozen=True)
class SummaryParties:
    """Party codes that get their own column in the booth summary.

    fp_parties are the first-preference columns (fp_alp, fp_lnp, ...); every
    other party, '' included, falls into fp_oth. tcp_parties are the
    two-candidate-preferred columns.
    """

    fp_parties: tuple[str, ...] = ("ALP", "LNP", "GRN", "ONP")
    tcp_parties: tuple[str, ...] = ("ALP", "LNP")


# Length limits of the dimension tables' text columns, checked as warnings.
TEXT_LIMITS = {
    "areas": {"name": 255, "declared_party": 5, "declared_name": 50},
    "booths": {"name": 50, "type": 2},
    "candidates": {"ballot_name": 255, "party": 4, "gender": 1, "sitting": 5},
    "parties": {"code": 5, "name": 50},
}
