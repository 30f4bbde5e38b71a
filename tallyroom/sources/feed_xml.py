"""Read feed documents tag by tag.

Where an element counts depends only on the elements that are open around it, so one pass with
a stack of open elements finds everything a load needs. Elements match by local name, case
included, whatever their namespace or prefix.
"""

from __future__ import annotations

import re
from xml.parsers import expat

_INTEGER = re.compile(r"\s*[+-]?[0-9]+\s*")
_DECIMAL = re.compile(r"\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\s*")

# What an element is, by what its parent is and by its own name.
_CHILDREN = {
    "area": {"candidates": "candidates", "booths": "booths"},
    "candidates": {"candidate": "candidate"},
    "booths": {"booth": "booth"},
    "booth": {"boothCandidates": "booth_candidates"},
    "booth_candidates": {"boothCandidate": "count"},
    "count": {"primaryVotes": "primary", "n2cpVotes": "tcp"},
}
_COUNTS = {"primary": 3, "tcp": 4}  # where in a row of counts each one stands
_TEXTS = {*_COUNTS, "time"}
_ROWS = {*_COUNTS, "count", "booth", "candidate"}


def integer(text: str | None) -> int | None:
    """Optionally signed digits fitting 32 bits, white space around them allowed; else None."""
    if text is None or not _INTEGER.fullmatch(text):
        return None
    value = int(text)
    return value if -2**31 <= value < 2**31 else None


class _Place:
    """What an element is, by its local name and kind, and what the tags met inside it are."""

    __slots__ = ("name", "kind", "inside")

    def __init__(self, name: str, kind: str | None):
        self.name, self.kind, self.inside = name, kind, {}


class FeedDocument:
    """The areas of one feed document with what they hold, each kind in order of start tags.

    An area is an `area_word` element whose parent is an `area_word`s element, at any depth,
    inside another area too; candidates, booths and counts belong to the area around them that
    is nearest. `reason` is None, or why the document can't be loaded: 'bad_xml' (not one
    well-formed element in UTF-8), 'no_timestamp' or 'bad_value' (a number that isn't one).

    Rows, in the order of their fields in `tallyroom.schemas`:
    areas (area_id, area, enrolment, counted, declared_party, declared_name, candidates, booths,
    booth_candidates, fp_votes, tcp_votes), the last five being tallies; booths (area_id,
    booth_id, name, type); candidates (area_id, ballot_position, ballot_name, party, gender,
    sitting); counts (area_id, booth_id, candidate_id, primary_votes, tcp_votes); parties
    (code, name).
    """

    def __init__(self, data: bytes, area_word: str):
        self.areas: list[list] = []
        self.booths: list[tuple] = []
        self.candidates: list[tuple] = []
        self.counts: list[list] = []
        self.parties: list[tuple] = []
        self.updated_text: str | None = None
        self._area, self._container = area_word, area_word + "s"
        self._places: dict[tuple, _Place] = {}
        self._open = [(self._place("", None), None, None)]  # where an element stands, its area, its own row
        self._texts: list[str] = []
        self._starts: list[int] = []  # where in _texts the text of each open text element starts
        self._numbers: dict[str | None, int | None] = {}  # those read so far, as most of them repeat
        self._sound = True
        self.reason = self._read(data)

    def _read(self, data: bytes) -> str | None:
        parser = self._parser = expat.ParserCreate("utf-8")
        parser.buffer_text = True
        parser.StartElementHandler, parser.EndElementHandler = self._start, self._end
        unknown: list[str] = []
        parser.SkippedEntityHandler = lambda name, is_parameter: unknown.append(name)
        try:
            data.decode("utf-8")
            parser.Parse(data, True)
        except (UnicodeDecodeError, expat.ExpatError):
            return "bad_xml"
        finally:
            self._parser = None
        if unknown or b"\0" in data:  # text that is missing here, or UTF-16
            return "bad_xml"
        if not self.updated_text:
            return "no_timestamp"
        return None if self._sound else "bad_value"

    def _number(self, text: str | None) -> int | None:
        if text not in self._numbers:
            self._numbers[text] = integer(text)
            self._sound &= self._numbers[text] is not None
        return self._numbers[text]

    def _place(self, name: str, kind: str | None) -> _Place:
        return self._places.setdefault((name, kind), _Place(name, kind))

    def _inside(self, parent: _Place, tag: str) -> _Place:
        """Where an element with this tag stands in `parent`; found once and remembered there."""
        name = tag.rpartition(":")[2]
        kind = _CHILDREN.get(parent.kind, {}).get(name)
        if kind not in _ROWS:
            if name == self._area and parent.name == self._container:
                kind = "area"
            elif name == "party" and parent.name == "parties":
                kind = "party"
            elif name == "generationDateTime":
                kind = "time"
        place = parent.inside[tag] = self._place(name, kind)
        return place

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        parent, area, row = self._open[-1]
        place = parent.inside.get(tag) or self._inside(parent, tag)
        kind = place.kind
        if kind in _TEXTS:
            # Only the first count of each type and the first time matter.
            if (self.updated_text if kind == "time" else row[_COUNTS[kind]]) is not None:
                place = self._place(place.name, None)
            else:
                if kind == "time":
                    self.updated_text = ""
                self._starts.append(len(self._texts))
                self._parser.CharacterDataHandler = self._texts.append
        elif kind == "count":
            row = [area[0], row[1], self._number(attributes.get("ballotOrderNumber")), None, None]
            self.counts.append(row)
            area[8] += 1
        elif kind is not None:
            area, row = self._add(kind, attributes.get, area, row)
        self._open.append((place, area, row))

    def _add(self, kind: str, get, area: list | None, row: tuple | None) -> tuple:
        """Note an element of the rarer kinds; the area and the row that hold for what is in it."""
        if kind == "booth":
            row = (area[0], self._number(get("id")), get("name", ""), get("typeCode", ""))
            self.booths.append(row)
            area[7] += 1
        elif kind == "candidate":
            self.candidates.append((area[0], self._number(get("ballotOrderNumber")), get("ballotName", ""),
                                    get("party", ""), get("gender", ""), get("sitting", "")))
            area[6] += 1
        elif kind == "area":
            area = [self._number(get("number")), get("name", ""), self._number(get("enrolment")),
                    get("percentRollCounted"), get("declaredPartyCode", ""), get("declaredBallotName", ""),
                    0, 0, 0, 0, 0]
            self._sound &= area[3] is None or _DECIMAL.fullmatch(area[3]) is not None
            self.areas.append(area)
        elif kind == "party":
            self.parties.append((get("code", ""), get("name", "")))
        return area, row

    def _end(self, tag: str) -> None:
        place, area, row = self._open.pop()
        kind = place.kind
        if kind in _TEXTS:
            text = "".join(self._texts[self._starts.pop():])
            if not self._starts:
                self._texts.clear()
                self._parser.CharacterDataHandler = None
            if kind == "time":
                self.updated_text = text
            else:
                at = _COUNTS[kind]
                row[at] = self._number(text) or 0
                area[at + 6] += row[at]
        elif kind == "count":
            self._sound &= row[3] is not None
