"""A small, independent, pure-Python model of the load and report rules.

It reads the snapshot tables with pyarrow and applies the rules line by line with the
standard ``json`` module, so it shares no code with the Spark plans. Tests compare
the Spark results with it on small snapshots.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})")
FILE = re.compile(r"(\d{4})-(\d{2})-(\d{2})-(\d{1,2})\.json\.gz")
INT_TEXT = re.compile(r"\s*[+-]?\d+\s*")
BIG = 2**63


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def file_hour(name: str):
    m = FILE.fullmatch(name)
    if not m:
        return None
    y, mo, d, h = map(int, m.groups())
    return datetime(y, mo, d, tzinfo=timezone.utc) + timedelta(hours=h)


def blank(line: str) -> bool:
    return line.strip(" \t\r\n") == ""


def strip_nul(value):
    if isinstance(value, str):
        return value.replace("\x00", "")
    if isinstance(value, list):
        return [strip_nul(v) for v in value]
    if isinstance(value, dict):
        return {k: strip_nul(v) for k, v in value.items()}
    return value


def count_nul(value) -> int:
    if isinstance(value, str):
        return value.count("\x00")
    if isinstance(value, list):
        return sum(count_nul(v) for v in value)
    if isinstance(value, dict):
        return sum(count_nul(v) for v in value.values())
    return 0


def parse_instant(text):
    if not isinstance(text, str) or not ISO.fullmatch(text):
        return None
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)
    except ValueError:
        return None


def event_id(doc):
    v = doc.get("id")
    if isinstance(v, bool):
        return None
    if isinstance(v, str):
        return int(v) if re.fullmatch(r"[0-9]+", v) and int(v) < BIG else None
    if isinstance(v, int):
        return v if -BIG <= v < BIG else None
    if isinstance(v, float) and v == int(v):
        return int(v)
    return None


def lenient(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -BIG <= v < BIG else None
    if isinstance(v, float):
        return int(v)
    if isinstance(v, str) and INT_TEXT.fullmatch(v):
        n = int(v)
        return n if -BIG <= n < BIG else None
    return None


def lenient32(v):
    n = lenient(v)
    return n if n is not None and -(2**31) <= n < 2**31 else None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def get(doc, *path):
    cur = doc
    for p in path:
        if isinstance(p, int):
            if not isinstance(cur, list) or len(cur) <= p:
                return None
            cur = cur[p]
        else:
            if not isinstance(cur, dict):
                return None
            cur = cur.get(p)
    return cur


@dataclass
class Line:
    archive_file: str
    line_no: int
    archive_hour: datetime
    landed_at: datetime
    line: str
    doc: dict | None = None
    event_id: int | None = None
    created_at: datetime | None = None
    reject_reason: str | None = None
    nul_count: int = 0


def validate(row: dict) -> Line:
    ln = Line(row["archive_file"], row["line_no"], file_hour(row["archive_file"]), utc(row["landed_at"]), row["line"])
    try:
        doc = json.loads(ln.line)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        ln.reject_reason = "bad_json"
        return ln
    ln.nul_count = count_nul(doc)
    ln.doc = strip_nul(doc)
    ln.event_id = event_id(ln.doc)
    ln.created_at = parse_instant(ln.doc.get("created_at"))
    if ln.event_id is None:
        ln.reject_reason = "bad_id"
    elif ln.created_at is None:
        ln.reject_reason = "bad_created_at"
    return ln


def facts_of(eid, created_at, doc) -> dict:
    doc = doc if isinstance(doc, dict) else {}
    sha = get(doc, "payload", "commits", 0, "sha")
    t = doc.get("type")
    return {
        "id": eid,
        "actor_id": lenient(get(doc, "actor", "id")),
        "actor_login": text(get(doc, "actor", "login")),
        "repo_id": lenient(get(doc, "repo", "id")),
        "repo_name": text(get(doc, "repo", "name")),
        "org_id": lenient(get(doc, "org", "id")),
        "org_login": text(get(doc, "org", "login")),
        "type": t if isinstance(t, str) else None,
        "created_at": created_at,
        "action": text(get(doc, "payload", "action")),
        "commit_id": sha if isinstance(sha, str) and sha != "" else None,
        "member_id": lenient(get(doc, "payload", "member", "id")),
        "language": text(get(doc, "payload", "repository", "language")),
    }


@dataclass
class Model:
    data_dir: str
    lines: list[Line] = field(default_factory=list)
    stored: list[dict] = field(default_factory=list)
    log: list[dict] = field(default_factory=list)
    push_details: list[dict] = field(default_factory=list)

    def __post_init__(self):
        seen = set()
        for row in read(self.data_dir, "archive_lines"):
            key = (row["archive_file"], row["line_no"])
            if blank(row["line"]) or key in seen:
                continue
            seen.add(key)
            self.lines.append(validate(row))
        self.stored = read(self.data_dir, "raw_events")
        for r in self.stored:
            for c in ("archive_hour", "created_at", "ingested_at"):
                r[c] = utc(r[c])
        self.log = read(self.data_dir, "ingest_log")
        for r in self.log:
            for c in ("archive_hour", "started_at", "finished_at"):
                r[c] = utc(r[c])
        self.push_details = read(self.data_dir, "push_details")

    def hour_valid(self) -> dict:
        ok = defaultdict(lambda: True)
        for ln in self.lines:
            ok[ln.archive_hour] = ok[ln.archive_hour] and ln.reject_reason is None
        return dict(ok)

    def raw(self) -> list[dict]:
        """R: stored rows plus the first loadable line of each unseen id."""
        valid_hours = self.hour_valid()
        stored_ids = {r["id"] for r in self.stored}
        first: dict[int, Line] = {}
        for ln in self.lines:
            if ln.reject_reason is None and valid_hours[ln.archive_hour] and ln.event_id not in stored_ids:
                cur = first.get(ln.event_id)
                if cur is None or (ln.archive_hour, ln.line_no) < (cur.archive_hour, cur.line_no):
                    first[ln.event_id] = ln
        out = []
        for r in self.stored:
            out.append({**r, "doc": json.loads(r["raw_event"])})
        for eid, ln in first.items():
            t = ln.doc.get("type")
            out.append(
                {
                    "id": eid,
                    "archive_hour": ln.archive_hour,
                    "type": t if isinstance(t, str) else None,
                    "created_at": ln.created_at,
                    "doc": ln.doc,
                }
            )
        return out

    def events(self) -> list[dict]:
        return [facts_of(r["id"], r["created_at"], r["doc"]) for r in self.raw()]


def push_detail(r: dict) -> dict:
    doc = r["doc"]
    commits = get(doc, "payload", "commits")
    shas = []
    if isinstance(commits, list):
        for c in commits:
            if isinstance(c, dict) and isinstance(c.get("sha"), str) and c.get("sha") != "":
                shas.append(c["sha"])
    return {
        **common_detail(r),
        "push_id": lenient(get(doc, "payload", "push_id")),
        "ref": text(get(doc, "payload", "ref")),
        "head": text(get(doc, "payload", "head")),
        "before": text(get(doc, "payload", "before")),
        "commit_count": len(shas),
        "distinct_commit_count": lenient32(get(doc, "payload", "distinct_size")),
        "commit_shas": shas,
    }


def common_detail(r: dict) -> dict:
    doc = r["doc"]
    return {
        "event_id": r["id"],
        "repo_id": lenient(get(doc, "repo", "id")),
        "repo_name": text(get(doc, "repo", "name")),
        "actor_id": lenient(get(doc, "actor", "id")),
        "actor_login": text(get(doc, "actor", "login")),
        "created_at": r["created_at"],
    }


def labels_text(v):
    if not v:
        return []
    return v


def issues_detail(r: dict) -> dict:
    doc = r["doc"]
    issue = ("payload", "issue")
    return {
        **common_detail(r),
        "action": text(get(doc, "payload", "action")),
        "issue_id": lenient(get(doc, *issue, "id")),
        "issue_number": lenient32(get(doc, *issue, "number")),
        "issue_title": text(get(doc, *issue, "title")),
        "issue_state": text(get(doc, *issue, "state")),
        "issue_author_login": text(get(doc, *issue, "user", "login")),
        "comments_count": lenient32(get(doc, *issue, "comments")),
        "labels": labels_text(get(doc, *issue, "labels")),
    }


def pull_request_detail(r: dict) -> dict:
    doc = r["doc"]
    pr = ("payload", "pull_request")
    merged = get(doc, *pr, "merged")
    reviewers = get(doc, *pr, "requested_reviewers")
    return {
        **common_detail(r),
        "action": text(get(doc, "payload", "action")),
        "pull_request_id": lenient(get(doc, *pr, "id")),
        "pull_request_number": lenient32(get(doc, *pr, "number")),
        "pull_request_title": text(get(doc, *pr, "title")),
        "pull_request_state": text(get(doc, *pr, "state")),
        "pull_request_author_login": text(get(doc, *pr, "user", "login")),
        "merged": merged if isinstance(merged, bool) else None,
        "merged_at": parse_instant(get(doc, *pr, "merged_at")),
        "additions": lenient32(get(doc, *pr, "additions")),
        "deletions": lenient32(get(doc, *pr, "deletions")),
        "changed_files": lenient32(get(doc, *pr, "changed_files")),
        "commits_count": lenient32(get(doc, *pr, "commits")),
        "review_comments_count": lenient32(get(doc, *pr, "review_comments")),
        "requested_reviewers_count": len(reviewers) if isinstance(reviewers, list) else 0,
    }


def fork_detail(r: dict) -> dict:
    doc = r["doc"]
    f = ("payload", "forkee")
    return {
        **common_detail(r),
        "forkee_id": lenient(get(doc, *f, "id")),
        "forkee_full_name": text(get(doc, *f, "full_name")),
        "forkee_owner_login": text(get(doc, *f, "owner", "login")),
        "forkee_html_url": text(get(doc, *f, "html_url")),
    }


def watch_detail(r: dict) -> dict:
    return {**common_detail(r), "action": text(get(r["doc"], "payload", "action"))}


DETAILS = {
    "PushEvent": push_detail,
    "WatchEvent": watch_detail,
    "ForkEvent": fork_detail,
    "IssuesEvent": issues_detail,
    "PullRequestEvent": pull_request_detail,
}
