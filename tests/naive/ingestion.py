"""Plain-Python reference implementations for ingesting API responses, archives, web pages and uploads."""

import csv
import hashlib
import html
import io
import itertools
import json
import os
import re
import zipfile
from collections import Counter
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.naive import values as v
from tests.support import stored_rows

HUB_URL = "https://www.hub.example/datasets/"
PREFERRED_RECORD_KEYS = [
    "item",
    "items",
    "row",
    "rows",
    "data",
    "list",
    "records",
    "result",
]


def _find_record_lists(node):
    if (
        isinstance(node, list)
        and node
        and not [item for item in node if not isinstance(item, dict)]
    ):
        yield node
    if isinstance(node, dict):
        for key in sorted(
            node, key=lambda key: (PREFERRED_RECORD_KEYS + [key]).index(key)
        ):
            yield from _find_record_lists(node[key])


def _flatten_json(node, path):
    if isinstance(node, dict):
        return [leaf for key in node for leaf in _flatten_json(node[key], [*path, key])]
    text = (
        node
        if node is None or isinstance(node, str)
        else json.dumps(node, ensure_ascii=False)
    )
    return [("_".join(path), text and re.sub('"?«|»"?', "", text))]


def _parse_records(payload):
    try:
        if payload["response_format"] == "json":
            tree = json.loads(
                (payload["body"] or b"").decode("utf-8-sig"), parse_float="«{}»".format
            )
            return [
                dict(_flatten_json(record, []))
                for record in next(_find_record_lists(tree), [])
            ]
        elements = minidom.parseString(payload["body"] or b"").getElementsByTagName("*")
    except (ValueError, ExpatError):
        return []
    candidates = [
        {
            leaf.localName: "".join(child.data for child in leaf.childNodes).strip()
            for leaf in descendants
        }
        for element in elements
        if {leaf.parentNode for leaf in (element.getElementsByTagName("*"))}
        == {element}
        for descendants in [element.getElementsByTagName("*")]
    ]
    max_field_count = max(map(len, candidates), default=0)
    return [fields for fields in candidates if len(fields) == max_field_count]


def _record_cells(data, is_json):
    for payload in stored_rows(data, "api_payloads"):
        if (payload["response_format"] == "json") == is_json:
            for no, record in enumerate(_parse_records(payload), start=1):
                for name, cell in record.items():
                    yield {
                        "payload_id": payload["payload_id"],
                        "record_no": no,
                        "column_name": name,
                        "cell": cell,
                    }


def json_records(data):
    return _record_cells(data, is_json=True)


def xml_records(data):
    return _record_cells(data, is_json=False)


@cache
def handled_payloads(data):
    processed = []
    for payload in stored_rows(data, "api_payloads"):
        records, target = _parse_records(payload), payload["target_column"]
        raw = {
            name: [record.get(name) for record in records]
            for name in dict.fromkeys(itertools.chain(*records))
        }
        if payload["response_format"] != "json":
            raw = {
                name: [cell or None for cell in cells] for name, cells in raw.items()
            }
        valid_indexes = [
            i
            for i in range(len(records))
            if not target or target not in raw or raw[target][i] is not None
        ]
        status_checks = {
            "http_error": not (payload["http_status"] or 999) < 400,
            "no_records": not raw,
            "missing_column": any(
                name and name not in raw
                for name in [target, *(payload["required_columns"] or [])]
            ),
            "empty": (
                not valid_indexes
                if target
                else all(
                    10 * cells.count(None) >= 7 * len(cells) for cells in raw.values()
                )
            ),
            "saved": True,
        }
        imputed = {
            name: v.handle_missing_values(name, cells)
            for name, cells in v.select_rows(raw, valid_indexes).items()
        }
        slug = (
            re.sub(r"[^\w-]", "_", payload["dataset_name"]).strip("_")
            or "public_statistics"
        )
        processed.append(
            payload
            | {
                "status": next(name for name in status_checks if status_checks[name]),
                "title": f"{slug}_processed.csv",
            }
            | {
                "raw": raw,
                "kept": valid_indexes,
                "actions": v.drop_nulls(action for action, _, _ in imputed.values()),
            }
            | {
                "cleaned": {
                    name: cells
                    for name, (_, _, cells) in imputed.items()
                    if cells is not None
                }
            }
        )
    return processed


def saved(deliveries):
    """Return the saved deliveries sorted by fetch time, the order in which they are applied."""
    return sorted(
        (row for row in deliveries if row["status"] == "saved"),
        key=lambda row: row["fetched_at"],
    )


def ingest_api_payloads(data):
    for payload in handled_payloads(data):
        base_url, _, query = payload["request_url"].partition("?")
        safe_query = "&".join(
            param for param in query.split("&") if param.split("=")[0] != "serviceKey"
        )
        row = v.pick(payload, "payload_id", "status", "title")
        row |= {
            "run_stamp": f"{payload['fetched_at']:%Y%m%d_%H%M%S}",
            "safe_url": f"{base_url}?{safe_query}".rstrip("?"),
        }
        for stage, table in (("before", payload["raw"]), ("after", payload["cleaned"])):
            row_count = (
                v.count_rows(table) if stage == "before" else len(payload["kept"])
            )
            counts = {
                "rows": row_count,
                "columns": len(table),
                "nulls": sum(c.count(None) for c in table.values()),
            }
            row |= {
                f"{name}_{stage}": n if payload["status"] == "saved" else None
                for name, n in counts.items()
            }
        yield row


def clean_api_records(data):
    for payload in saved(handled_payloads(data)):
        for name, cells in payload["cleaned"].items():
            for index, cell in zip(payload["kept"], cells):
                value_column = {str: "text_value", float: "number_value"}.get(
                    type(cell), "time_value"
                )
                row = {
                    "payload_id": payload["payload_id"],
                    "record_no": index + 1,
                    "column_name": name,
                }
                yield row | dict.fromkeys(
                    ["text_value", "number_value", "time_value"]
                ) | {value_column: cell}


def api_summary_documents(data):
    for payload in {
        (row["api_url"], row["title"]): row for row in saved(handled_payloads(data))
    }.values():
        yield v.pick(payload, "api_url", "title", "payload_id") | {
            "dropped_columns": ", ".join(
                name for name in payload["raw"] if name not in payload["cleaned"]
            )
            or "없음",
            "kept_columns": ", ".join(payload["cleaned"]),
            "action_count": len(payload["actions"])
            + (len(payload["kept"]) < v.count_rows(payload["raw"])),
        }


def incremental_refresh(data):
    stored_ids = {
        _merge_key(document): document["document_id"]
        for document in reversed(stored_rows(data, "library_docs"))
    }
    versions_by_key = {}
    for payload in saved(handled_payloads(data)):
        versions_by_key.setdefault(
            ("public_data", payload["api_url"], payload["title"]), []
        ).append(payload)
    for key, versions in versions_by_key.items():
        latest = v.pick(versions[-1], "api_url", "title", "payload_id", "fetched_at")
        counts = {"rows_after": len(versions[-1]["kept"]), "versions": len(versions)}
        yield latest | counts | {"stored_id": stored_ids.get(key)}


def _read_csv_members(body):
    try:
        archive = zipfile.ZipFile(io.BytesIO(body))
    except zipfile.BadZipFile:
        return None
    paths = sorted(
        (path for path in archive.namelist() if path[-4:] == ".csv"),
        key=lambda p: p.replace("/", "\0"),
    )
    return [(path, archive.read(path)) for path in paths]


def _decode_body(body, *charsets):
    for charset in charsets:
        try:
            return charset, str(body, charset)
        except (LookupError, ValueError):
            pass
    return None, None


def archive_first_csv(data):
    for archive in stored_rows(data, "dataset_archives"):
        members = _read_csv_members(archive["body"])
        path, content = members[0] if members else (None, None)
        yield {
            "archive_id": archive["archive_id"],
            "status": (
                "ok" if members else "bad_archive" if members is None else "no_csv"
            ),
            "csv_members": None if members is None else len(members),
            "member_path": path,
            "byte_count": path and len(content),
            "content_sha256": path and hashlib.sha256(content).hexdigest(),
        }


def _preprocess_table(raw):
    names = [name.strip().lower().replace(" ", "_") for name in raw]
    numeric_flags = [v.is_numeric_column(cells) for cells in raw.values()]
    typed_columns = [
        list(map(v.number, cells)) if is_numeric else cells
        for cells, is_numeric in zip(raw.values(), numeric_flags)
    ]
    distinct_indexes = v.distinct_row_indexes(typed_columns)
    columns = []
    zero_count = 0
    is_heart_dataset = all(
        name in map(v.squash, names)
        for name in ("age", "cholesterol", "maxhr", "heartdisease")
    )
    for name, is_numeric, cells in zip(names, numeric_flags, typed_columns):
        cells = [cells[index] for index in distinct_indexes]
        if is_numeric and is_heart_dataset and name in ("cholesterol", "restingbp"):
            zero_count, cells = zero_count + cells.count(0), [
                cell or None for cell in cells
            ]
        cells = (
            v.fill_nulls(cells, v.median(cells))
            if is_numeric
            else [c.strip() for c in v.fill_nulls(cells, "missing")]
        )
        columns.append((name, "number_value" if is_numeric else "text_value", cells))
    return {"kept": distinct_indexes, "columns": columns, "zeros": zero_count}


@cache
def _process_archives(data):
    processed = []
    for archive, first_csv in zip(
        stored_rows(data, "dataset_archives"), archive_first_csv(data)
    ):
        dataset_ref = archive["dataset_ref"].strip().lower()
        dataset_id = re.sub(
            r"^https?://(www\.)?hub\.example/datasets/", "", dataset_ref
        ).strip("/")
        row = archive | {
            "dataset_id": dataset_id,
            "status": first_csv["status"] if "/" in dataset_id else "bad_ref",
            "title": None,
        }
        if row["status"] == "ok":
            raw = v.read_csv(
                _decode_body(_read_csv_members(archive["body"])[0][1], "utf-8-sig")[1]
                or ""
            )
            title = dataset_id.replace("/", "__") + "_processed.csv"
            row["status"] = "saved" if raw else "bad_csv"
            row |= {"title": title, "raw": raw, **_preprocess_table(raw)} if raw else {}
        processed.append(row)
    return processed


def ingest_dataset_archives(data):
    latest_archive_ids = {
        row["dataset_id"]: row["archive_id"] for row in saved(_process_archives(data))
    }
    for row in _process_archives(data):
        raw = row.get("raw")
        yield v.pick(row, "archive_id", "dataset_id", "status", "title") | {
            "column_count": raw and len(raw),
            "rows_before": raw and v.count_rows(raw),
            "rows_after": raw and len(row["kept"]),
            "nulls_before": raw and sum(cells.count(None) for cells in raw.values()),
            "nulls_after": raw
            and sum(cells.count(None) for _, _, cells in row["columns"]),
            "zeros_as_missing": raw and row["zeros"],
            "is_current": latest_archive_ids.get(row["dataset_id"])
            == row["archive_id"],
        }


def preprocess_archive_tables(data):
    for archive in saved(_process_archives(data)):
        for column_no, (name, value_column, cells) in enumerate(
            archive["columns"], start=1
        ):
            for index, cell in zip(archive["kept"], cells):
                cell_key = {
                    "archive_id": archive["archive_id"],
                    "row_no": index + 1,
                    "column_no": column_no,
                }
                yield cell_key | {
                    "column_name": name,
                    "number_value": None,
                    "text_value": None,
                } | {value_column: cell}


def _merge_key(row):
    return (
        row["source_type"],
        row["source_url"],
        row["title"] if row["source_type"] == "public_data" else None,
    )


def _replay_collection(data):
    """Upsert deliveries one at a time in fetch order and return the catalog and daily outcome counts."""
    category_names = {
        row["category_id"]: row["category_name"]
        for row in stored_rows(data, "categories")
    }
    catalog = [
        v.pick(row, "source_type", "source_url", "title")
        | {"stored_id": row["document_id"], "outcome": "kept", "delivery_id": None}
        | {"category_name": category_names.get(row["category_id"])}
        for row in stored_rows(data, "library_docs")
    ]
    deliveries = [
        row
        | {
            "source_type": "kaggle",
            "source_url": HUB_URL + row["dataset_id"],
            "delivery_id": row["archive_id"],
        }
        for row in _process_archives(data)
    ] + [
        row
        | {
            "source_type": "public_data",
            "source_url": row["api_url"],
            "delivery_id": row["payload_id"],
        }
        for row in handled_payloads(data)
    ]
    documents_by_key = {
        _merge_key(document): document for document in reversed(catalog)
    }
    outcome_counts = {}
    for delivery in sorted(deliveries, key=lambda row: row["fetched_at"]):
        key = _merge_key(delivery)
        outcome = (
            "failed"
            if delivery["status"] != "saved"
            else "updated" if key in documents_by_key else "inserted"
        )
        outcome_counts.setdefault(
            (delivery["fetched_at"].date(), delivery["source_type"]), Counter()
        )[outcome] += 1
        if outcome == "inserted":
            catalog.append(
                documents_by_key.setdefault(
                    key, {"stored_id": None, "category_name": "배치 수집 데이터"}
                )
            )
        if outcome != "failed":
            document = documents_by_key[key]
            fields = (
                "source_type",
                "source_url",
                "title",
                "delivery_id",
                "category_name",
            )
            document |= v.pick(document | delivery, *fields)
            document["outcome"] = (
                "inserted" if document["stored_id"] is None else "updated"
            )
    return catalog, outcome_counts


def upsert_documents(data):
    return _replay_collection(data)[0]


def daily_collection_run(data):
    for (day, source_type), counts in _replay_collection(data)[1].items():
        row = {
            "run_day": day,
            "source_type": source_type,
            "succeeded": counts["inserted"] + counts["updated"],
        }
        yield row | v.pick(counts, "failed", "inserted", "updated")


def decode_web_pages(data):
    for fetch in stored_rows(data, "web_fetches"):
        if fetch["body"] is not None:
            declared_charsets = re.findall(
                r"charset=([\w-]+)", (fetch["content_type"] or "").lower()
            )[:1]
            charset, text = _decode_body(
                fetch["body"], *declared_charsets, "utf-8", "cp949", "euc-kr"
            )
            text = text if charset else str(fetch["body"], "utf-8", "replace")
            yield {
                "fetch_id": fetch["fetch_id"],
                "charset": charset or "lossy",
                "html": text,
            }


def _strip_html(markup):
    return " ".join(html.unescape(re.sub("</?[a-zA-Z][^>]*>", " ", markup)).split())


def _find_innermost_elements(tag_pattern, markup, match_end_tag=True):
    """Return (tag, content) for each closed element matching ``tag_pattern`` that has no nested match."""
    end_tag = r"\1" if match_end_tag else f"(?:{tag_pattern})"
    return re.findall(
        rf"(?is)<({tag_pattern})\b[^>]*>((?:(?!<(?:{tag_pattern})\b).)*?)</{end_tag}\s*>",
        markup,
    )


@cache
def _parse_pages(data):
    pages = {}
    for page in decode_web_pages(data):
        markup = re.sub(
            r"(?is)<!--.*?(-->|\Z)|<(script|style|noscript|svg)\b.*?(</\2>|\Z)",
            " ",
            page["html"],
        )
        tables = (
            [
                [
                    _strip_html(cell)
                    for _, cell in _find_innermost_elements("td|th", row, False)
                ]
                for _, row in _find_innermost_elements("tr", table)
            ]
            for _, table in _find_innermost_elements("table", markup)
        )
        meta_tags = [
            dict(re.findall(r'(\w+)="([^"]*)"', tag))
            for tag in re.findall("(?i)<meta[^>]*>", markup)
        ]
        meta_tags = [
            {name.lower(): value for name, value in meta.items()} for meta in meta_tags
        ]
        descriptions = [
            meta.get("content", "")
            for meta in meta_tags
            if meta.get("name", "").lower() == "description"
        ]
        blocks = [
            (tag.lower(), _strip_html(text))
            for tag, text in _find_innermost_elements("h1|h2|h3|p|li", markup)
        ]
        pages[page["fetch_id"]] = {
            "title": _strip_html(
                " ".join(text for _, text in _find_innermost_elements("title", markup))
            ),
            "description": _strip_html("".join(descriptions[-1:])),
            "blocks": [(tag, text) for tag, text in blocks if text[1:]],
            "tables": [rows for table in tables if (rows := list(filter(any, table)))],
        }
    return pages


def page_blocks(data):
    for fetch_id, page in _parse_pages(data).items():
        for no, (tag, text) in enumerate(page["blocks"], start=1):
            yield {"fetch_id": fetch_id, "block_no": no, "tag": tag, "text": text}


def page_tables(data):
    for fetch_id, page in _parse_pages(data).items():
        for table_no, rows in enumerate(page["tables"], start=1):
            for row_no, row in enumerate(rows, start=1):
                for no, cell in enumerate(row, start=1):
                    yield {
                        "fetch_id": fetch_id,
                        "table_no": table_no,
                        "row_no": row_no,
                        "column_no": no,
                        "cell": cell,
                    }


def page_table_csv(data):
    for fetch_id, page in _parse_pages(data).items():
        for table_no, rows in [
            table for table in enumerate(page["tables"], start=1) if table[1][1:]
        ][:1]:
            padded_rows = list(zip(*itertools.zip_longest(*rows, fillvalue="")))
            buffer = io.StringIO()
            for row in padded_rows:
                stripped = [re.sub(r"\[[^]]+]", "", cell).strip() for cell in row]
                normalized = [
                    cell.translate({ord(","): "", ord("%"): "", ord("−"): "-"})
                    for cell in stripped
                ]
                csv.writer(buffer).writerow(
                    n if re.match(r"-?[0-9]+(\.[0-9]+)?$", n) else s
                    for s, n in zip(stripped, normalized)
                )
            shape = {"row_count": len(padded_rows), "column_count": len(padded_rows[0])}
            yield {
                "fetch_id": fetch_id,
                "table_no": table_no,
                **shape,
                "csv_text": buffer.getvalue()[:-2],
            }


def _match_url(raw_url):
    """Match the URL, defaulting its scheme to HTTPS. Return a match with the host as group 1, or None."""
    return re.match(
        r"(?s)https?://([^/?#]+).*",
        re.sub("^(?!https?://)", "https://", raw_url.strip()),
    )


def page_text(data):
    for fetch in stored_rows(data, "web_fetches"):
        if (page := _parse_pages(data).get(fetch["fetch_id"])) and (
            url_match := _match_url(fetch["url"])
        ):
            dedup_keys = [text.lower() for _, text in page["blocks"]]
            unique_blocks = [
                text
                for i, (_, text) in enumerate(page["blocks"])
                if dedup_keys.index(dedup_keys[i]) == i
            ][:250]
            header = {
                "제목": page["title"],
                "요약": page["description"],
                "출처 URL": url_match[0],
            }
            yield {
                "fetch_id": fetch["fetch_id"],
                "page_title": page["title"],
                "description": page["description"],
            } | {
                "kept_blocks": len(unique_blocks),
                "text": "\n\n".join(
                    [
                        *(
                            f"{label}: {value}"
                            for label, value in header.items()
                            if value
                        ),
                        "본문:",
                        *unique_blocks,
                    ]
                ),
            }


def ingest_web_pages(data):
    tables = {row["fetch_id"]: row["csv_text"] for row in page_table_csv(data)}
    texts = {row["fetch_id"]: row["text"] for row in page_text(data)}
    for fetch in stored_rows(data, "web_fetches"):
        fetch_id = fetch["fetch_id"]
        url_match = _match_url(fetch["url"])
        row = {"fetch_id": fetch_id, "source_url": url_match and url_match[0]}
        row |= dict.fromkeys(["title", "content", "table_count", "block_count"])
        if (
            not url_match
            or fetch["body"] is None
            or (fetch["http_status"] or 999) >= 400
        ):
            yield row | {"status": "fetch_failed" if url_match else "bad_url"}
        elif fetch_id not in tables and len(texts[fetch_id]) < 30:
            yield row | {"status": "too_short"}
        else:
            page = _parse_pages(data)[fetch_id]
            yield row | {
                "status": "csv_table" if fetch_id in tables else "text",
                "title": (page["title"] or url_match[1])[:80]
                + (".csv" if fetch_id in tables else ".txt"),
                "content": tables.get(fetch_id, texts[fetch_id]),
                "table_count": len(page["tables"]),
                "block_count": len(page["blocks"]),
            }


def assign_unique_filenames(names):
    used_names = set()
    for name in names:
        stem, extension = os.path.splitext(name)
        suffixed_names = (f"{stem}_{no}{extension}" for no in itertools.count(1))
        unique_name = next(
            itertools.filterfalse(
                used_names.__contains__, itertools.chain([name], suffixed_names)
            )
        )
        used_names.add(unique_name)
        yield unique_name


def unique_file_names(data):
    files = [
        row for row in stored_rows(data, "uploads") if row["file_name"] and row["body"]
    ]
    files.sort(key=lambda row: row["submitted_at"])
    names = [row["file_name"].split("/")[-1].replace("\\", "_") for row in files]
    for row, name, stored_name in zip(files, names, assign_unique_filenames(names)):
        yield {
            "upload_id": row["upload_id"],
            "base_name": name,
            "stored_name": stored_name,
        }


def ingest_uploads(data):
    for upload in stored_rows(data, "uploads"):
        name, error_status = upload["file_name"], None
        if not name:
            text = upload["typed_text"]
        elif not upload["body"]:
            text, error_status = None, "empty"
        elif name.lower().endswith(".pdf"):
            pages = enumerate(
                (page.strip() for page in v.fill_nulls(upload["page_texts"] or [], "")),
                start=1,
            )
            text = "".join(
                f"[페이지 {no:02}]\n{page}\n\n" for no, page in pages if page
            )
        elif name.lower().endswith((".txt", ".md", ".csv")):
            text = _decode_body(upload["body"], "utf-8-sig", "cp949")[1]
            error_status = "undecodable" if text is None else None
        else:
            text, error_status = None, "unsupported"
        content = (text or "").strip() or None
        yield {
            "upload_id": upload["upload_id"],
            "status": error_status or ("saved" if content else "blank"),
            "source_type": "upload" if name else "manual",
            "title": name or (upload["title"] or "").strip() or "직접 작성 문서",
            "content": content,
        }
