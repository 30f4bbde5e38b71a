"""A plain-Python reading of feed archives, used to check the Spark jobs.

It walks each document with ElementTree and applies the validation,
flattening and merge rules row by row. Slow and single-machine, but written
independently of the Spark code.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal

_INT = re.compile(r"\s*([+-]?[0-9]+)\s*")
_DEC = re.compile(r"\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*")
_ISO = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)"
                  r"(?:Z|[+-][0-9]{2}:[0-9]{2})?")


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1].split(":")[-1]


def as_int(text):
    if text is None:
        return None
    m = _INT.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def as_dec(text):
    if text is None or not _DEC.fullmatch(text):
        return None
    v = Decimal(_DEC.fullmatch(text).group(1)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < 1000 else None


def wall_clock(text):
    import datetime as dt
    if text is None:
        return None
    m = _ISO.fullmatch(text.strip())
    if not m:
        return None
    try:
        return dt.datetime.fromisoformat(m.group(1)[:26])
    except ValueError:
        return None


def children(el, name):
    return [c for c in el if local(c.tag) == name]


def grandchildren(el, container, name):
    return [g for c in children(el, container) for g in children(c, name)]


def read_member(blob: bytes):
    try:
        archive = zipfile.ZipFile(io.BytesIO(blob))
        info = next((i for i in archive.infolist() if i.filename == "publicResults.xml"), None)
        if info is None:
            return "no_member", None
        return "ok", archive.read(info)
    except Exception:
        return "bad_archive", None


def areas_of(root, word):
    found = {id(g) for el in root.iter() if local(el.tag) == word + "s" for g in children(el, word)}
    return [el for el in root.iter() if id(el) in found]


def parse(blob: bytes, word: str):
    """(reason, document) for one archive; document is None unless accepted."""
    status, data = read_member(blob)
    return (status, None) if status != "ok" else parse_xml(data, word)


def parse_xml(data: bytes, word: str):
    """(reason, document) for the bytes of one feed document."""
    try:
        data.decode("utf-8")
        root = ET.fromstring(data)
    except Exception:
        return "bad_xml", None
    stamps = [el for el in root.iter() if local(el.tag) == "generationDateTime"]
    if not stamps or not (stamps[0].text or ""):
        return "no_timestamp", None
    areas = areas_of(root, word)
    for a in areas:
        if as_int(a.get("number")) is None or as_int(a.get("enrolment")) is None:
            return "bad_value", None
        if a.get("percentRollCounted") is not None and not _DEC.fullmatch(a.get("percentRollCounted")):
            return "bad_value", None
        for c in grandchildren(a, "candidates", "candidate"):
            if as_int(c.get("ballotOrderNumber")) is None:
                return "bad_value", None
        for b in grandchildren(a, "booths", "booth"):
            if as_int(b.get("id")) is None:
                return "bad_value", None
            for bc in grandchildren(b, "boothCandidates", "boothCandidate"):
                pv, n2 = children(bc, "primaryVotes"), children(bc, "n2cpVotes")
                if as_int(bc.get("ballotOrderNumber")) is None or not pv or as_int(pv[0].text) is None:
                    return "bad_value", None
                if n2 and as_int(n2[0].text) is None:
                    return "bad_value", None
    parties = [p for el in root.iter() if local(el.tag) == "parties" for p in children(el, "party")]
    return None, {"root": root, "areas": areas, "parties": parties, "updated_text": stamps[0].text}


def flatten(path, election, doc):
    """Rows of areas, booths, candidates, parties and votes of one accepted document."""
    def g(el, k):
        return el.get(k) if el.get(k) is not None else ""

    out = {"areas": [], "booths": [], "candidates": [], "parties": [], "votes": []}
    for i, a in enumerate(doc["areas"], 1):
        out["areas"].append((path, election, i, as_int(a.get("number")), g(a, "name"),
                             as_int(a.get("enrolment")), as_dec(a.get("percentRollCounted")),
                             g(a, "declaredPartyCode"), g(a, "declaredBallotName")))
    bpos = cpos = vpos = 0
    for a in doc["areas"]:
        aid = as_int(a.get("number"))
        for c in grandchildren(a, "candidates", "candidate"):
            cpos += 1
            out["candidates"].append((path, election, cpos, aid, as_int(c.get("ballotOrderNumber")),
                                      g(c, "ballotName"), g(c, "party"), g(c, "gender"),
                                      g(c, "sitting")))
        for b in grandchildren(a, "booths", "booth"):
            bpos += 1
            bid = as_int(b.get("id"))
            out["booths"].append((path, election, bpos, aid, bid, g(b, "name"), g(b, "typeCode")))
            for bc in grandchildren(b, "boothCandidates", "boothCandidate"):
                vpos += 1
                cid = as_int(bc.get("ballotOrderNumber"))
                n2 = children(bc, "n2cpVotes")
                out["votes"].append((path, election, vpos, aid, bid, cid, 1,
                                     as_int(children(bc, "primaryVotes")[0].text)))
                out["votes"].append((path, election, vpos, aid, bid, cid, 2,
                                     as_int(n2[0].text) if n2 else None))
    for i, p in enumerate(doc["parties"], 1):
        out["parties"].append((path, election, i, g(p, "code"), g(p, "name")))
    return out


def load_folder(folder: str):
    """Parse every archive of a folder's feed_archives table in plain Python."""
    import pyarrow.parquet as pq

    archives = pq.read_table(f"{folder}/feed_archives.parquet").to_pylist()
    elections = {r["election"]: r["area_word"]
                 for r in pq.read_table(f"{folder}/elections.parquet").to_pylist()}
    docs = []
    for r in archives:
        word = elections.get(r["election"], "district")
        reason, doc = parse(r["content"], word)
        docs.append(dict(path=r["path"], election=r["election"], mtime=r["modification_time"],
                         reason=reason, doc=doc, word=word))
    return docs


def numbered(docs, ledger_rows):
    """sync per path: ledger rows of the election plus rank by (mtime, path)."""
    base = {}
    for row in ledger_rows:
        base[row["election"]] = base.get(row["election"], 0) + 1
    out = {}
    by_election = {}
    for d in docs:
        by_election.setdefault(d["election"], []).append(d)
    for e, ds in by_election.items():
        for rank, d in enumerate(sorted(ds, key=lambda d: (d["mtime"], d["path"])), 1):
            out[d["path"]] = base.get(e, 0) + rank
    return out


def merge(docs, stored_rows, syncs):
    """Replay stored rows then accepted writes; returns key -> (votes, sync, is_new) and revisions."""
    state = {}
    for r in stored_rows:
        key = (r["election"], r["area_id"], r["booth_id"], r["candidate_id"], r["vote_type"])
        state[key] = (r["votes"], r["sync"], False)
    revisions = []
    accepted = [d for d in docs if d["reason"] is None]
    for d in sorted(accepted, key=lambda d: (d["election"], syncs[d["path"]])):
        rows = flatten(d["path"], d["election"], d["doc"])["votes"]
        for (path, e, pos, aid, bid, cid, vt, votes) in sorted(rows, key=lambda r: (r[2], r[6])):
            key = (e, aid, bid, cid, vt)
            if key in state and state[key][0] != votes:
                old = state[key][0]
                revisions.append((e, aid, bid, cid, vt, path, pos, syncs[path], old, votes,
                                  old is not None and votes is not None and votes < old))
            is_new = state[key][2] if key in state else True
            state[key] = (votes, syncs[path], is_new)
    return state, revisions


def load_tables(folder, *names):
    """The documents of several archive tables of a folder, as load_folder gives them."""
    import pyarrow.parquet as pq

    elections = {r["election"]: r["area_word"] for r in pq.read_table(f"{folder}/elections.parquet").to_pylist()}
    docs = []
    for name in names:
        for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist():
            reason, doc = parse(r["content"], elections.get(r["election"], "district"))
            docs.append(dict(path=r["path"], election=r["election"], mtime=r["modification_time"], reason=reason, doc=doc))
    return docs


def fold(text):
    return text.rstrip(" ").upper()


def dimensions(docs, syncs):
    """(areas, booths, candidates) by their keys, each election's from its newest clean snapshot."""
    keys = {"areas": lambda r: [("id", r[3]), ("name", fold(r[4]))], "booths": lambda r: [r[3:5]],
            "candidates": lambda r: [r[3:5]]}
    out = {}
    for table, keys_of in keys.items():
        chosen = {}
        for d in sorted((d for d in docs if d["reason"] is None), key=lambda d: syncs[d["path"]]):
            rows = flatten(d["path"], d["election"], d["doc"])[table]
            found = [k for r in rows for k in keys_of(r)]
            if len(found) == len(set(found)):
                chosen[d["election"]] = rows
        out[table] = {(r[1], *(r[3:4] if table == "areas" else r[3:5])): r for rows in chosen.values() for r in rows}
    return out["areas"], out["booths"], out["candidates"]


def replay(docs, stored_rows, syncs):
    """(document, labelled state) after each accepted snapshot in sync order, per election.

    Each election starts with (None, its labelled stored state). A state maps (election, area,
    booth, candidate, vote type) to votes.
    """
    areas, booths, candidates = dimensions(docs, syncs)

    def shown(state):
        return {k: v for k, v in state.items() if k[:2] in areas and k[:3] in booths and (*k[:2], k[3]) in candidates}

    for election in sorted({d["election"] for d in docs}):
        state = {(election, r["area_id"], r["booth_id"], r["candidate_id"], r["vote_type"]): r["votes"]
                 for r in stored_rows if r["election"] == election}
        yield election, None, shown(state)
        for d in sorted((d for d in docs if d["election"] == election and d["reason"] is None), key=lambda d: syncs[d["path"]]):
            for row in flatten(d["path"], election, d["doc"])["votes"]:
                state[(election, *row[3:7])] = row[7]
            yield election, d, shown(state)
