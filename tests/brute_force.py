"""Row-by-row reference implementations in plain Python, used to verify the Spark jobs."""

import gzip
import ipaddress
import json
import re
import zlib
from datetime import UTC, datetime
from zoneinfo import ZoneInfo, available_timezones

FIELDS = ("agent", "user_event", "user_login", "datetime_iso8601", "ip_address")
ZONES = available_timezones()


def decode(path, content):
    """Decompress and decode a file. Return ``(status, text)``, where text is None on failure."""
    if path.endswith(".gz"):
        try:
            content = gzip.decompress(content or b"\x1f")
        except (OSError, EOFError, zlib.error):
            return "bad_compression", None
    try:
        return "ok", content.decode()
    except UnicodeDecodeError:
        return "bad_utf8", None


def strict_loads(text):
    def reject(value):
        raise ValueError(value)

    def reject_duplicate_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    return json.loads(
        text, object_pairs_hook=reject_duplicate_keys, parse_constant=reject
    )


def parse_file(path, content):
    """Parse a JSON file. Return ``(status, records)``, where records is None on failure."""
    status, text = decode(path, content)
    if text is None:
        return status, None
    try:
        value = strict_loads(text)
    except ValueError:
        return "bad_json", None
    return "ok", value if isinstance(value, list) else [value]


def field(record, name):
    value = record.get(name) if isinstance(record, dict) else None
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_event_time(text):
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?",
        text or "",
        re.ASCII,
    )
    try:
        return match and datetime.fromisoformat(match[1])
    except ValueError:
        return None


def address_number(text):
    try:
        return int(ipaddress.IPv4Address(text or ""))
    except ValueError:
        return None


def parse_staged_records(files, prefix=""):
    """Return every record in the well-formed files, with its file metadata, row number and fields as strings."""
    return [
        file
        | {"row_no": row_no, "record": record}
        | {name: field(record, name) for name in FIELDS}
        for file in files
        if file["file_path"].startswith(prefix)
        for row_no, record in enumerate(
            parse_file(file["file_path"], file["content"])[1] or [], start=1
        )
    ]


def parse_typed_records(files, prefix=""):
    """Return the staged records with parsed event times and the landing table's lineage columns."""
    return [
        row
        | {"datetime_iso8601": parse_event_time(row["datetime_iso8601"])}
        | {"log_file_name": row["file_path"], "log_file_row_id": row["row_no"]}
        for row in parse_staged_records(files, prefix)
    ]


def filter_v2_records(records):
    return [record for record in records if record["agent"] is None]


def enrich(events, ip_ranges, labels):
    tod_names = {row["hour"]: row["tod_name"] for row in labels}
    valid_ranges = [
        r
        for r in ip_ranges
        if r["timezone"] in ZONES and None not in (r["start_ip_int"], r["end_ip_int"])
    ]
    rows = []
    for event in events:
        ip_int = address_number(event["ip_address"])
        utc_time = event["datetime_iso8601"]
        for ip_range in valid_ranges if ip_int is not None and utc_time else []:
            if not ip_range["start_ip_int"] <= ip_int <= ip_range["end_ip_int"]:
                continue
            local_time = (
                utc_time.replace(tzinfo=UTC)
                .astimezone(ZoneInfo(ip_range["timezone"]))
                .replace(tzinfo=None)
            )
            if local_time.hour in tod_names:
                rows.append(
                    {
                        "ip_address": event["ip_address"],
                        "gamer_name": event["user_login"],
                        "game_event_name": event["user_event"],
                        "game_event_utc": utc_time,
                        **{
                            name: ip_range[name]
                            for name in ("city", "region", "country")
                        },
                        "gamer_ltz_name": ip_range["timezone"],
                        "game_event_ltz": local_time,
                        "dow_name": local_time.strftime("%a"),
                        "tod_name": tod_names[local_time.hour],
                    }
                )
    return rows


def merge(target, source, with_local_time=True):
    def merge_key(row):
        return row["gamer_name"], row["game_event_utc"], row["game_event_name"]

    existing_keys = {merge_key(row) for row in target if None not in merge_key(row)}
    overrides = {} if with_local_time else {"game_event_ltz": None}
    return target + [
        row | overrides for row in source if merge_key(row) not in existing_keys
    ]


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            larger, smaller = sorted(
                (component_by_node[a], component_by_node[b]), key=len, reverse=True
            )
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return component_by_node
