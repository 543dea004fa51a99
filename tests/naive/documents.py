"""Naive reference implementations of the document catalog: display names, profiling, edits, chunking and retrieval."""

import hashlib
import itertools
import math
import re
from collections import Counter
from functools import cache

import numpy as np

from tests.naive import values as v
from tests.naive.ingestion import ingest_uploads
from tests.support import stored_rows

CHURN_COLUMNS = (
    "age gender calls internetusage monthlycharge customersupportcalls contractlength datausage smsusage paymentmethod "
    "region churn"
)
HEART_COLUMNS = "age sex chestpaintype restingbp cholesterol fastingbs restingecg maxhr exerciseangina oldpeak stslope heartdisease"
STOP_WORDS = "csv txt md pdf file data dataset train test about explain 설명 데이터 파일 문서 대해 대한 관련"
SYNONYM_PAIRS = "지하철=subway 전철=subway 아파트=apartment 부동산=apartment 가격=price 기상=weather 날씨=weather 심장=heart 질환=disease"


def _documents(data):
    return stored_rows(data, "library_docs")


def _is_csv(document):
    return document["title"][-4:].lower() == ".csv"


def _table(document, max_rows=None):
    return v.read_csv(document["content"], max_rows) if _is_csv(document) else None


def load_csv_tables(data):
    return [
        (document, table)
        for document in _documents(data)
        if (table := _table(document)) and v.count_rows(table)
    ]


def expand_csv_documents(data):
    for document, table in load_csv_tables(data):
        for column_no, (name, cells) in enumerate(table.items(), start=1):
            for row_no, cell in enumerate(cells, start=1):
                cell_key = {
                    "document_id": document["document_id"],
                    "row_no": row_no,
                    "column_no": column_no,
                }
                yield cell_key | {"column_name": name, "cell": cell}


def _infer_display_name(document):
    search_text = (
        v.squash(document["title"])
        + " "
        + v.squash("".join(_table(document, 20) or ""))
    )
    name_patterns = {
        "고객 이탈": ["churn|고객이탈"],
        "심장 질환": ["heart|cardio|심장"],
    }
    name_patterns["아동-어머니 IQ"] = ["child|아동", "mother|mom|어머니", "iq"]
    matches = [
        name
        for name, patterns in name_patterns.items()
        if all(re.search(p, search_text) for p in patterns)
    ]
    stem = re.sub(
        "[-_]",
        " ",
        re.fullmatch(r"(?s)(.+?|)(\.[^.]+)?", document["title"].split("/")[-1])[1],
    )
    words = [
        w
        for w in re.split(r"(\w+)", stem)
        if w.lower() not in ("csv", "data", "dataset", "processed")
    ]
    return (
        matches[0] if matches else " ".join("".join(words).split()) or "CSV"
    ) + " 데이터"


def display_names(data):
    for document in _documents(data):
        name = _infer_display_name(document)
        yield v.pick(document, "document_id") | {
            "inferred_name": name,
            "shown_name": document["display_name"] or name,
        }


def _build_csv_context(document):
    table = _table(document, 20)
    names = list(
        table
        or filter(None, map(str.strip, document["content"].split("\n")[0].split(",")))
    )
    lines = (
        [
            "CSV 데이터 요약",
            "컬럼 목록: " + ", ".join(names),
            f"컬럼 개수: {len(names)}개",
        ]
        if names
        else []
    )
    for label, is_numeric in [("수치형", True), ("범주형", False)] if table else []:
        columns = [
            name
            for name, cells in table.items()
            if (bool(cells) and v.is_numeric_column(cells)) == is_numeric
        ]
        lines.append(f"{label} 컬럼: {', '.join(columns) or '없음'}")
    return {
        "is_readable": bool(table),
        "column_count": len(names),
        "summary": "".join(f"{line}\n" for line in lines),
    }


def csv_context(data):
    return [
        v.pick(document, "document_id") | _build_csv_context(document)
        for document in filter(_is_csv, _documents(data))
    ]


def detect_domain(data):
    for document, table in load_csv_tables(data):
        churn_hits, heart_hits = (
            len(set(map(v.squash, table)) & set(names.split()))
            for names in (CHURN_COLUMNS, HEART_COLUMNS)
        )
        display_name = (
            document["display_name"] or _infer_display_name(document)
        ).lower()
        title = document["title"].lower()
        weather_columns = set(map(str.lower, table)) & {
            "temperature",
            "precipitation",
            "visibility",
        }
        domain_matches = {
            "churn": churn_hits >= 6 or re.search("churn|고객|이탈", display_name),
            "heart": heart_hits >= 6 or re.search("heart|cardio|심장", display_name),
            "weather": weather_columns or re.search("weather|기상", title),
            "subway": re.search("subway|지하철", title),
            "real_estate": re.search("apartment|apt|아파트|price", title),
        }
        domain = next(
            (name for name in domain_matches if domain_matches[name]), "generic"
        )
        yield {
            "document_id": document["document_id"],
            "domain": domain,
            "churn_hits": churn_hits,
            "heart_hits": heart_hits,
        }


def infer_column_types(table):
    return {
        name: (
            ("numeric", list(map(v.number, cells)))
            if v.is_numeric_column(cells)
            else v.infer_column_type(cells)
        )
        for name, cells in table.items()
    }


def summarize_table(typed_columns):
    columns = v.profile(typed_columns)
    row_count = len(next(iter(typed_columns.values()))[1])
    null_count = sum(column["null_count"] for column in columns)
    periods = [
        [time.date() for time in v.drop_nulls(values)]
        for kind, values in typed_columns.values()
        if kind == "date"
    ] + [
        [int(year) for year in v.drop_nulls(values)]
        for name, (kind, values) in typed_columns.items()
        if (name.lower(), kind) == ("year", "numeric")
    ]
    period = [str(value) for value in sorted(next(iter(periods), []))] or [None]
    return {
        "row_count": row_count,
        "column_count": len(typed_columns),
        **{
            f"{kind}_columns": sum(c["kind"] == kind for c in columns)
            for kind in ("numeric", "date", "categorical")
        },
        "identifier_columns": sum(column["role"] == "identifier" for column in columns),
        "null_cells": null_count,
        "null_share": null_count / row_count / len(typed_columns),
        "first_columns": ", ".join(list(typed_columns)[:8]),
        "period_start": period[0],
        "period_end": period[-1],
    }


def profile_csv_documents(data):
    for document, table in load_csv_tables(data):
        typed_columns = infer_column_types(table)
        target = next(
            (
                column["column_name"]
                for column in v.rank_target_candidates(v.profile(typed_columns))
            ),
            None,
        )
        yield {
            "document_id": document["document_id"],
            **summarize_table(typed_columns),
            "target_column": target,
        }


def classify_csv_columns(data):
    for document, table in load_csv_tables(data):
        columns = v.profile(infer_column_types(table))
        ranks = {
            column["position"]: rank
            for rank, column in enumerate(v.rank_target_candidates(columns), start=1)
        }
        for column in columns:
            row = v.pick(
                column,
                "position",
                "column_name",
                "kind",
                "role",
                "null_count",
                "distinct_count",
            )
            yield {
                "document_id": document["document_id"],
                **row,
                "target_rank": ranks.get(column["position"]),
            }


def explain_target_candidates(data):
    for document, table in load_csv_tables(data):
        for rank, column in enumerate(
            v.rank_target_candidates(v.profile(infer_column_types(table))), start=1
        ):
            name, distinct_count, row_count = (
                v.squash(column["column_name"]),
                column["distinct_count"],
                v.count_rows(table),
            )
            keywords = sorted(
                word for word in [*v.TARGET_LIKE.split("|"), "returned"] if word in name
            )
            keywords += ["y"] * (name in ("y", "targety"))
            reason_flags = {
                "keyword": keywords,
                "binary": distinct_count == 2,
                "few_classes": column["task"] == "classification"
                and 2 < distinct_count <= min(20, max(3, row_count // 3)),
                "continuous": column["task"] == "regression" and distinct_count > 2,
                "last_column": column["position"] == len(table),
                "mostly_distinct": not keywords and distinct_count * 5 > row_count * 4,
            }
            yield v.pick(
                column, "column_name", "score", "task", "distinct_count", "null_count"
            ) | {
                "document_id": document["document_id"],
                "rank": rank,
                "keywords": keywords,
                "reasons": [reason for reason in reason_flags if reason_flags[reason]],
                "is_recommended": rank == 1,
            }


def filter_document_list(data):
    categories = {
        row["category_id"]: row["category_name"]
        for row in stored_rows(data, "categories")
    }
    documents = [
        document
        | names
        | {"category_name": categories.get(document["category_id"], "카테고리 없음")}
        for document, names in zip(_documents(data), display_names(data))
    ]
    documents.sort(
        key=lambda row: (str(row["created_at"] or ""), row["document_id"]), reverse=True
    )
    search_texts = [
        "{shown_name} {title} {category_name} {content}".format(**row).lower()
        for row in documents
    ]
    for request in (
        row
        for row in stored_rows(data, "user_requests")
        if row["request_kind"] == "search"
    ):
        keyword = (request["request_text"] or "").strip().lower()
        category_counts = Counter()
        for row, text in zip(documents, search_texts):
            if keyword in text and request["category_id"] in (
                None,
                0,
                row["category_id"],
            ):
                category_counts[row["category_id"]] += 1
                positions = {
                    "position": category_counts.total(),
                    "category_position": category_counts[row["category_id"]],
                }
                yield v.pick(request, "request_id") | v.pick(
                    row, "document_id", "shown_name", "category_name"
                ) | positions


def infer_task(data):
    for (document, table), profile in zip(
        load_csv_tables(data), profile_csv_documents(data)
    ):
        known_targets = (
            name
            for candidate in ("churn", "heartdisease")
            for name in table
            if v.squash(name) == candidate
        )
        target = next(known_targets, profile["target_column"])
        row = {
            "document_id": document["document_id"],
            "target_column": target,
            "task": None,
            "stratify": False,
        }
        if target is None:
            yield row | {
                "usable_rows": None,
                "distinct_values": None,
                "verdict": "no_target",
            }
            continue
        kind, values = infer_column_types(table)[target]
        class_sizes = Counter(v.drop_nulls(values)).values()
        row_count = sum(class_sizes)
        distinct_count = len(class_sizes)
        row |= {"usable_rows": row_count, "distinct_values": distinct_count}
        if row_count < 10 or distinct_count < 2:
            yield row | {"verdict": "too_few_rows" if row_count < 10 else "one_value"}
        elif kind == "numeric" and (
            distinct_count > 10 or distinct_count / row_count > 0.2
        ):
            yield row | {"task": "regression", "verdict": "ok"}
        else:
            too_many_classes = distinct_count > min(50, max(10, row_count // 2))
            has_rare_class = row_count < 20 and 1 in class_sizes
            verdict = (
                "too_many_classes"
                if too_many_classes
                else "rare_class" if has_rare_class else "ok"
            )
            stratify = (
                verdict == "ok"
                and 1 not in class_sizes
                and distinct_count <= 3 * row_count // 10
            )
            yield row | {
                "task": "classification",
                "verdict": verdict,
                "stratify": stratify,
            }


def _load_edits(data, kind):
    edits = [
        edit for edit in stored_rows(data, "catalog_edits") if edit["edit_kind"] == kind
    ]
    return sorted(edits, key=lambda edit: edit["edited_at"])


def rename_documents(data):
    latest_edits = {edit["document_id"]: edit for edit in _load_edits(data, "rename")}
    for document in _documents(data):
        edit = latest_edits.get(document["document_id"])
        name = (
            ((edit["new_name"] or "").strip() or _infer_display_name(document))
            if edit
            else document["display_name"]
        )
        yield {
            "document_id": document["document_id"],
            "display_name": name,
            "edit_id": edit and edit["edit_id"],
        }


def ensure_categories(data):
    requests = [
        (edit["edited_at"], (edit["new_name"] or "").strip())
        for edit in _load_edits(data, "create_category")
    ]
    requests += [
        (row["fetched_at"], row["category_name"].strip())
        for row in stored_rows(data, "api_payloads")
    ]
    seen_names = {""}
    for category in stored_rows(data, "categories"):
        seen_names.add(category["category_name"].lower())
        yield {
            "stored_id": category["category_id"],
            "category_name": category["category_name"],
            "is_new": False,
        }
    for _, name in sorted(requests):
        if name.lower() not in seen_names:
            seen_names.add(name.lower())
            yield {"stored_id": None, "category_name": name, "is_new": True}


def _chunk_document(document):
    content = document["content"]
    windows = (
        content[i * 400 :][:500].strip()
        for i in range(math.ceil((len(content) - 100) / 400))
    )
    bodies = list(filter(None, windows)) if content[500:] else [content]
    if summary := _is_csv(document) and _build_csv_context(document)["summary"]:
        bodies = [
            summary,
            *(summary + "\nCSV 행 데이터 일부:\n" + body for body in bodies),
        ]
    title = (document["display_name"] or document["title"] or "제목 없음").strip()
    original_title = document["title"].strip()
    header = f"제목: {title}\n" + f"원본 파일명: {original_title}\n" * (
        original_title not in ("", title)
    )
    for i, body in enumerate(bodies, start=1):
        ids = {
            "chunk_id": f"{document['document_id']}-{i - 1}",
            "document_id": document["document_id"],
        }
        metadata = {
            "title": title,
            "original_title": original_title,
            "category_id": document["category_id"] or 0,
        }
        yield ids | metadata | {
            "chunk_index": i,
            "text": f"{header}chunk {i}\n내용: {body}",
        }


@cache
def _hash_bucket(token):
    return int(hashlib.sha256(token.encode()).hexdigest()[:8], 16) % 384


def embed(text):
    normalized = (text or "").lower().strip()
    counts = np.bincount(
        [
            *map(
                _hash_bucket,
                normalized.split() + re.findall("(?s)(?=(..))", normalized),
            ),
            384,
        ]
    )[:384]
    return counts / (np.linalg.norm(counts) or 1)


@cache
def build_chunk_index(data):
    chunks = itertools.chain(*map(_chunk_document, _documents(data)))
    return [chunk | {"embedding": embed(chunk["text"]).tolist()} for chunk in chunks]


def reindex_documents(data):
    updated_contents = {
        edit["document_id"]: edit["content"]
        for edit in _load_edits(data, "refresh")
        if edit["content"] is not None
    }
    for document in _documents(data):
        document_id = document["document_id"]
        for chunk in _chunk_document(
            document
            | {"content": updated_contents.get(document_id, document["content"])}
        ):
            yield v.pick(chunk, "chunk_id", "document_id", "chunk_index", "text") | {
                "is_rebuilt": document_id in updated_contents
            }


def stream_index_uploads(data):
    for upload, result in zip(stored_rows(data, "uploads"), ingest_uploads(data)):
        if result["status"] == "saved":
            document = upload | result | {"document_id": 0}
            fallback = (
                _infer_display_name(document)
                if upload["file_name"]
                else result["title"]
            )
            for chunk in _chunk_document(
                document
                | {"display_name": (upload["display_name"] or "").strip() or fallback}
            ):
                yield v.pick(
                    upload | chunk,
                    "upload_id",
                    "chunk_index",
                    "title",
                    "category_id",
                    "text",
                )


def _tokenize_with_synonyms(text):
    """Tokenize the text, mapping each token to whether it was added only by synonym expansion."""
    words = set(re.findall("[0-9a-z가-힣]{2,}", (text or "").lower())) - set(
        STOP_WORDS.split()
    )
    tokens = dict.fromkeys(itertools.filterfalse(str.isdigit, words), False)
    for pair in SYNONYM_PAIRS.split():
        if tokens.keys() & pair.split("="):
            tokens = dict.fromkeys(pair.split("="), True) | tokens
    return tokens


def _tokenize_document_names(data):
    return [
        (row, _tokenize_with_synonyms(f"{row['display_name'] or ''} {row['title']}"))
        for row in _documents(data)
    ]


def search_tokens(data):
    for document, tokens in _tokenize_document_names(data):
        for token, is_synonym in tokens.items():
            yield {
                "document_id": document["document_id"],
                "token": token,
                "is_synonym": is_synonym,
            }


def load_questions(data):
    return [
        request
        for request in stored_rows(data, "user_requests")
        if request["request_kind"] == "ask"
    ]


@cache
def match_titles(data):
    matches = []
    tokenized_names = _tokenize_document_names(data)
    for question in load_questions(data):
        query_tokens = _tokenize_with_synonyms(question["request_text"])
        scores = [
            (
                sum(
                    (
                        3
                        if q in name_tokens
                        else any(q in d or d in q for d in name_tokens)
                    )
                    for q in query_tokens
                ),
                document["document_id"],
            )
            for document, name_tokens in tokenized_names
            if question["category_id"] in (None, 0, document["category_id"])
        ]
        for rank, (score, document_id) in enumerate(
            sorted(scores, reverse=True)[:5], start=1
        ):
            if score:
                matches.append(
                    {
                        "request_id": question["request_id"],
                        "rank": rank,
                        "document_id": document_id,
                        "score": score,
                    }
                )
    return matches


@cache
def _hits(data, scoped):
    """Return the request ID, search scope and up to five nearest chunks for each question."""
    chunks, results = build_chunk_index(data), []
    embeddings = np.array([chunk["embedding"] for chunk in chunks])
    for question in load_questions(data):
        matched_ids = {
            row["document_id"]
            for row in match_titles(data)
            if row["request_id"] == question["request_id"]
        }
        scope = (
            "all"
            if not scoped
            else (
                "title"
                if matched_ids
                else "category" if question["category_id"] else "all"
            )
        )
        field, allowed = (
            ("document_id", matched_ids)
            if matched_ids
            else ("category_id", {question["category_id"]})
        )
        distances = ((embeddings - embed(question["request_text"])) ** 2).sum(axis=1)
        sorted_indexes = np.argsort(distances.round(9), kind="stable")
        candidates = (
            i for i in sorted_indexes if scope == "all" or chunks[i][field] in allowed
        )
        request_fields = {"request_id": question["request_id"], "scope": scope}
        hits = [
            chunks[i] | request_fields | {"rank": rank, "distance": distances[i]}
            for rank, i in zip(range(1, 6), candidates)
        ]
        results.append((request_fields, hits))
    return results


def nearest_chunks(data):
    fields = "request_id", "rank", "document_id", "chunk_index", "distance"
    return [v.pick(hit, *fields) for _, hits in _hits(data, False) for hit in hits]


def scoped_retrieval(data):
    fields = "request_id", "rank", "scope", "document_id", "chunk_index", "distance"
    return [v.pick(hit, *fields) for _, hits in _hits(data, True) for hit in hits]


def answer_questions(data):
    for request_fields, hits in _hits(data, True):
        blocks = map(
            "[문서 {rank}]\n제목: {title}\nchunk: {chunk_index}\n내용:\n{text}".format_map,
            hits,
        )
        yield request_fields | {
            "hit_count": len(hits),
            "source_count": len({hit["document_id"] for hit in hits}),
            "context": "\n\n".join(blocks) or None,
            "notice": None if hits else "관련 문서를 찾지 못했습니다.",
        }


def answer_sources(data):
    for _, hits in _hits(data, True):
        for source_no, document_id in enumerate(
            dict.fromkeys(hit["document_id"] for hit in hits), start=1
        ):
            document_hits = [hit for hit in hits if hit["document_id"] == document_id]
            page_splits = [
                re.split(r"\[페이지 ([0-9]+)]\n?", hit["text"].partition("내용:")[2])
                for hit in document_hits
            ]
            passages = ["".join(parts[::2]).strip() for parts in page_splits]
            pages = [
                "".join(f"page {int(page):02}. " for page in parts[1:2])
                for parts in page_splits
            ]
            yield v.pick(document_hits[0], "request_id", "document_id", "title") | {
                "source_no": source_no,
                "distance": min(hit["distance"] for hit in document_hits),
                "passages": passages,
                "excerpts": [
                    f"{page}...{text[:120].strip()}..."
                    for page, text in zip(pages, passages)
                ],
            }


def highlight_evidence(data):
    contents = {
        document["document_id"]: document["content"] for document in _documents(data)
    }
    for source in answer_sources(data):
        text = contents[source["document_id"]]
        mark_count = 0
        for fragment in (
            p[start : start + 30].strip()
            for p in source["passages"]
            for start in range(0, len(p) - 30, 30)
        ):
            if len(fragment) >= 10:
                mark_count += text.count(fragment)
                text = f"<mark>{fragment}</mark>".join(text.split(fragment))
        yield v.pick(source, "request_id", "document_id") | {
            "mark_count": mark_count,
            "marked_text": text,
        }
