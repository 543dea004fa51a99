"""Builders for small edge-case test tables. All names, keys and malformed text are synthetic."""

import datetime
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.sources.tables import SCHEMAS
from tests.support import make_timestamp, make_zip

BOM = "\N{BYTE ORDER MARK}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HARD_SPACE = "\N{NO-BREAK SPACE}"
HUB_URL = "https://www.hub.example/datasets/"
API_KEY = "MADE-UP-FOR-TESTS"
SAMPLE_TEXT = (
    "The quick brown fox jumps over the lazy dog, 다람쥐 헌 쳇바퀴에 타고파 🦊. "
)


def with_sequential_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: row_id} | row for row_id, row in enumerate(rows, start=1)]


def payload(body, **fields) -> dict:
    """Build an API payload row for the default feed. List and dict bodies are serialized as JSON."""
    text = (
        json.dumps(body, ensure_ascii=False) if isinstance(body, list | dict) else body
    )
    return {
        "fetched_at": make_timestamp(2),
        "dataset_name": "air quality",
        "category_name": "Weather",
        "api_url": "https://api.example/air",
        "request_url": f"https://api.example/air?page=1&serviceKey={API_KEY}&size=9",
        "response_format": "json",
        "http_status": 200,
        "body": text.encode() if isinstance(text, str) else text,
    } | fields


def _api_payloads() -> list[dict]:
    columns = {
        "day": [
            None,
            "2024/01/31",
            "2024/02/30",
            " 2024/03/01",
            "2024-03-02",
            None,
            *["2024/04/01"] * 3,
            None,
        ],
        "moment": ["2024-03-10T02:30:00", None, *["2024-03-11T00:00:00"] * 8],
        "amount": ["1", "2.5", " 3 ", "1e1", "x", *[None] * 5],
        "mixed": ["1", "2", "1d", "12f", *[None] * 6],
        "seven_gaps": ["a", "b", "c", *[None] * 7],
        "six_gaps": ["b", "b", "B", "B", *[None] * 6],
        "zip-code": [None, *range(9)],
        "full": ["", *["2024-01-01"] * 9],
        "label": [*["y"] * 9, None],
    }
    records = [dict(zip(columns, row)) for row in zip(*columns.values())]
    nested_json = '{"meta":[1,{"x":1}],"z":{"rows":[{"q":1}]},"data":{"list":[],"item":[{"a_b":1,"a":{"b":2.50,"c":{}},'
    nested_json += '"t":true,"l":[1.10,{"é":null},"한\\n"],"n":null},{}]}}'
    xml = '<r xmlns:n="u"><h><c>0</c></h><i k="1"><n:a> x&amp;y </n:a><b/><b><![CDATA[<2>]]></b></i>'
    xml += "<j><a/><b>3</b></j></r>"
    rows = with_sequential_ids(
        "payload_id",
        [
            payload({"response": {"items": records}}, fetched_at=make_timestamp(3)),
            payload(
                records,
                target_column="label",
                required_columns=["", "day", None],
                category_name="weather",
            ),
            payload(
                records,
                target_column="amount",
                dataset_name="(*)",
                category_name="Brand New",
            ),
            payload(
                [{"name": f"n{i}" if i else None} for i in range(21)],
                dataset_name="이름 목록 ½",
            ),
            payload(
                [{"name": f"n{i}" if i else None} for i in range(20)],
                dataset_name="이름 목록 ½",
            ),
            payload(
                BOM + nested_json,
                dataset_name="nested",
                request_url=f"https://api.example/air?serviceKey={API_KEY}",
            ),
            payload(
                xml,
                response_format="xml",
                dataset_name="markup",
                request_url="http://a.example?myserviceKey=1",
            ),
            payload(
                "<only><leaf>1</leaf></only>",
                response_format="xml",
                dataset_name="markup",
                fetched_at=make_timestamp(1),
            ),
            payload([{"a": None}], dataset_name="nothing left"),
            payload([{"a": None, "b": 1}], target_column="a"),
            payload(records, required_columns=["Day"]),
            payload(records, http_status=500),
            payload(records, http_status=None),
            *(
                payload(body)
                for body in (
                    None,
                    b"",
                    b'{"items": [{"a": 1}',
                    '["한"]'.encode("cp949"),
                    [{}],
                )
            ),
            payload({"item": {"a": 1}}),
            payload("<a><b>cut", response_format="xml"),
        ],
    )
    return rows + rows[:2]


def _dataset_archives() -> list[dict]:
    heart_csv = (
        " Age ,Cholesterol,Max HR,HeartDisease,RestingBP,Note,Void\n"
        + "\n".join(
            [
                "40,0,1,1,0, a ,",
                "40.0,-0,1,1,0, a ,NA",
                "41,200,,0,0,,",
                '42,301,3,0,0,"x,\n""y""",',
                "43",
            ]
        )
    )
    archives = [
        (
            " Owner/Heart/ ",
            make_zip(
                {"data-old.csv": "a\n1", "data/x.csv": BOM + heart_csv, "README.md": ""}
            ),
        ),
        (
            "http://hub.example/datasets/owner/heart",
            make_zip({"a.csv": "a\n1", "B.csv": "cholesterol,,a,a\r\n0,1,2,3\r\n"}),
        ),
        ("owner/stored", make_zip({"only-header.csv": "a,b"})),
        ("owner/stored", make_zip({"t.csv": "a\n1,2"})),
        ("owner/other", make_zip({"t.csv": 'a\n"open'})),
        ("owner/other", make_zip({"t.csv": "이름\n값".encode("cp949")})),
        ("owner/other", make_zip({"t.csv": ""})),
        ("owner/other", make_zip({"T.CSV": "a\n1"})),
        ("owner/other", make_zip({"t.csv": "a\n1"})[:30]),
        ("owner/other", None),
        ("ownerless", make_zip({"t.csv": "a\n1"})),
    ]
    rows = [
        {"fetched_at": make_timestamp(2), "dataset_ref": ref, "body": body}
        for ref, body in archives
    ]
    return with_sequential_ids("archive_id", rows) + with_sequential_ids(
        "archive_id", rows[:1]
    )


def _web_fetches() -> list[dict]:
    article_html = (
        "<TITLE> One &amp; two </TITLE><svg><title>icon</title><p>hidden</p></svg>"
        '<meta NAME="Description" content=" a  b ">'
        "<script>'<p>no</p>'</script><!-- <p>no</p> --><p>lost<p>ke<b>pt</b></p><li>x</li><h1>Same&nbsp;text</h1>"
        "<h2>SAME TEXT</h2><p>wrong end</li><h3>한글 제목</h3><p>never closed"
    )
    tables_html = (
        f"<title>{'long ' * 20}</title><table><tr><td>alone</td></tr></table><table><tr><td></td></tr></table>"
        '<table><tr><td>outer<table><tr><th>a, "b"</th><th>c [1]</th><th>[]</th></tr><tr><td>1,234[2]</td></tr>'
        "<tr><td>−5.5%</td><td>1,2 kg</td></tr></table></td></tr></table><table><tr><td>unclosed</td></tr>"
    )
    pages = [
        (
            f"{WIDE_SPACE}Example.com/기사/a.html?x=1#top ",
            "text/html; Charset=EUC-KR",
            article_html.encode("euc-kr"),
        ),
        (
            "https://Example.com/기사/a.html",
            "text/html; charset=euc-kr",
            "<p>똠방각하</p>".encode("cp949"),
        ),
        (
            "http://t.example:8080",
            "text/html; charset=x-none",
            (BOM + tables_html).encode(),
        ),
        (
            "HTTP://a",
            None,
            b"<p>bad \xff\xff bytes</p><table><tr><td>[1]</td></tr><tr><td>2</td></tr></table>",
        ),
        (
            "many.example/" + "p" * 100,
            None,
            "".join(f"<li>item {i}</li>" for i in range(260)).encode(),
        ),
        ("...", "", b""),
        ("https:///path", None, article_html.encode()),
        (" ", None, article_html.encode()),
        ("gone.example", None, None),
    ]
    rows = [
        dict(
            fetched_at=make_timestamp(2),
            url=url,
            http_status=200,
            content_type=content_type,
            body=body,
        )
        for url, content_type, body in pages
    ]
    rows += [rows[0] | {"http_status": 404}, rows[0] | {"http_status": None}]
    return with_sequential_ids("fetch_id", rows) + with_sequential_ids(
        "fetch_id", rows[:1]
    )


def _uploads() -> list[dict]:
    names = "a.txt dir/a.txt a_1.txt a_3.txt a.txt a.txt a_1_1.txt A.txt .env .env x\\y.md".split()
    rows = [
        {"file_name": name, "body": b" text "}
        for name in [*names, "dir/", "dir/", "end.", "end.", "a_01.txt"]
    ] + [
        {"typed_text": f"{HARD_SPACE}note\n", "title": "  ", "category_id": 1},
        {
            "typed_text": SAMPLE_TEXT * 20,
            "title": " Titled ",
            "display_name": " Shown ",
            "file_name": "",
        },
        {"typed_text": WIDE_SPACE},
        {"file_name": "Members.CSV", "body": f"{BOM}age,churn\n30,1".encode()},
        {"file_name": "korean.txt", "body": "똠방각하".encode("cp949")},
        {"file_name": "broken.txt", "body": b"\xff\xff"},
        {"file_name": "blank.md", "body": f"{BOM} \n".encode()},
        {"file_name": "empty.exe", "body": b""},
        {
            "file_name": "scan.pdf",
            "body": b"%PDF",
            "page_texts": [None, " ", " third ", *[""] * 97, "last"],
        },
        {"file_name": "image.pdf", "body": b"%PDF"},
    ]
    return with_sequential_ids(
        "upload_id", [{"submitted_at": make_timestamp(2)} | row for row in rows]
    )


def _to_csv_text(header: str, rows) -> str:
    return "\n".join([header, *(",".join(map(str, row)) for row in rows)])


def _library_docs() -> list[dict]:
    csv_by_title = {
        "quirks.CSV": 'a,a,,"x,y"\r\n\r\n1,NA," ""q""\nz ",5" disk\r\n  \r\n2\r\n',
        "late-flaw_data.csv": _to_csv_text("child,Mom IQ", [(1, 2)] * 20 + [(1, 2, 3)]),
        "unclosed.csv": ' a , ,b\n"1,2',
        "header only.csv": "Heart_Disease,b",
        "dataset_processed.csv": "",
        "years.csv": _to_csv_text(
            "YEAR,Temperature,void",
            [(2000.7 + i, f'"1,{i}00[a]"', "") for i in range(5)],
        ),
        "지하철 apt.csv": _to_csv_text(
            "when,user_id,status", [(f"01/{i + 10}/2024", i, i == 0) for i in range(12)]
        ),
        "classes.csv": _to_csv_text(
            "x,label", [(i % 3, f"c{i % 13}") for i in range(24)]
        ),
        "prices.csv": _to_csv_text(
            "size,kind,price",
            [(i % 9, "ab"[i % 2], i % 9 * 3 + i % 2) for i in range(40)],
        ),
        "customer_churn.csv": _to_csv_text(
            "calls,Churn,seq", [(i % 10, int(i % 10 > 6), i) for i in range(40)]
        ),
        "no features.csv": _to_csv_text("id,flag", [(i, i % 2) for i in range(12)]),
        "one value.csv": _to_csv_text("churn", [[1]] * 12),
        "constant.csv": "a,zero\n1,0.0\n1,-0.0",
    }
    rows = [
        {"title": title, "content": content} for title, content in csv_by_title.items()
    ] + [
        {"title": " ", "content": " " * 600},
        {"title": "", "display_name": "", "content": " short "},
        {
            "title": "notes/.hidden",
            "display_name": " 내용: 전철 ",
            "content": f"[페이지 3]\n{SAMPLE_TEXT * 9}[페이지 104]\n{SAMPLE_TEXT}",
        },
        {
            "title": "Café_2024-data.",
            "content": "100% of a_b " * 80,
            "source_type": "",
            "metadata_path": "cut.json",
        },
        {"title": "Twin.txt", "content": SAMPLE_TEXT, "category_id": 1},
        {
            "title": "Twin.txt",
            "content": SAMPLE_TEXT,
            "category_id": 1,
            "source_type": "upload",
            "source_url": "",
        },
        {
            "title": "old",
            "content": "a",
            "source_type": "kaggle",
            "source_url": f"{HUB_URL}owner/stored",
            "category_id": 4,
        },
        {
            "title": "older",
            "content": "a",
            "source_type": "kaggle",
            "source_url": f"{HUB_URL}owner/stored",
        },
        {"title": "own__er_processed.csv", "content": "a\n1"},
        {"title": "x_processed.csv", "content": "a\n1"},
        {
            "title": "air_quality_processed.csv",
            "content": "a\n1",
            "source_type": "public_data",
        }
        | {
            "source_url": "https://api.example/air",
            "metadata_path": "data/processed/public_data/air.json",
        },
        {"title": "bare.csv", "content": "a\n1"},
    ]
    row_defaults = (
        dict(
            category_id=[None, 1, 2][i % 3],
            created_at=make_timestamp(1 + i % 4) if i % 5 else None,
        )
        for i in range(99)
    )
    return with_sequential_ids(
        "document_id", [defaults | row for defaults, row in zip(row_defaults, rows)]
    )


def _run_manifests() -> list[dict]:
    actions = [
        {"column": f"c{i}", "action": "fill", "value": [None, 1.5, "말", 7][i % 4]}
        for i in range(9)
    ]
    manifests = {
        "cut.json": '{"source": "web", "title": "Twin", "nested": {"a": [1}',
        "empty.json": "",
        "list.json": '[{"source": "web", "title": "classes"}]',
        "trailing.json": '{"source": "web", "title": "prices"} {}',
        "misspelt.json": '{"source": "web", "title": "years", "ok": tru}',
        "data/processed/kaggle/a.json": {
            "source": "kaggle",
            "processed_file": "x/Twin.txt",
        },
        "data/processed/kaggle/x.json": {
            "source": "kaggle",
            "processed_file": "x_processed.csv",
            "dataset_id": "o/x",
        },
        "data/processed/web/b.json": {
            "source": "web",
            "title": "Twin",
            "url": "https://b.example",
        },
        "data/processed/web/a.json": {"source": "web", "title": "Twin"},
        "data/processed/public_data/bare.json": {
            "source": "public_data",
            "processed_file": "a/bare.csv",
        },
        "data/processed/public_data/air.json": {
            "source": "public_data",
            "collected_at": "2024-01-01T00:00:00+00:00",
        }
        | {
            "missing_report": {
                "rows_before": 9,
                "dropped_columns": ["p", "q"],
                "actions": actions,
            }
        },
    }
    return [
        {
            "metadata_path": path,
            "manifest_json": (
                manifest if isinstance(manifest, str) else json.dumps(manifest)
            ),
        }
        for path, manifest in manifests.items()
    ]


def _catalog_edits() -> list[dict]:
    edits = [
        (
            "rename",
            {"document_id": 1, "new_name": "latest", "edited_at": make_timestamp(9)},
        ),
        ("rename", {"document_id": 1, "new_name": "late but older"}),
        ("rename", {"document_id": 10, "new_name": WIDE_SPACE}),
        ("rename", {"document_id": 999, "new_name": "unknown"}),
        ("rename", {"new_name": "no id"}),
        ("refresh", {"document_id": 16, "content": "much shorter"}),
        ("refresh", {"document_id": 16}),
        ("refresh", {"document_id": 17, "content": " " * 501}),
        *(
            ("create_category", {"new_name": name})
            for name in (" fresh ", "Fresh", "WEATHER", " ", None)
        ),
        *(
            ("delete_category", {"category_id": category_id})
            for category_id in (2, 2, 4, None)
        ),
        (
            "bundle",
            {
                "title": "loser.csv",
                "legacy_title": "Twin.txt",
                "content": "a\n1",
                "file_path": "loser.csv",
            },
        ),
        (
            "bundle",
            {
                "title": "Twin.txt",
                "content": " a\n2 ",
                "new_name": "Twin",
                "category_id": 3,
            },
        ),
        (
            "bundle",
            {"title": "renamed.csv", "legacy_title": "years.csv", "content": "a\n3"},
        ),
        ("bundle", {"title": "renamed.csv", "content": " "}),
        ("bundle", {"title": "older", "content": "a", "category_id": 2}),
    ]
    rows = with_sequential_ids(
        "edit_id",
        [
            {"edited_at": make_timestamp(2), "edit_kind": kind} | fields
            for kind, fields in edits
        ],
    )
    return rows + rows[-3:]


def _user_requests() -> list[dict]:
    questions = [
        (None, None),
        (" ", 0),
        ("data about csv", None),
        ("TWIN twins", None),
        ("twin", 2),
        ("lazy dog", 3),
    ]
    questions += [
        ("지하철 가격?", None),
        ("hidden 전철", None),
        ("quick brown fox", 99),
        ("cust price", None),
    ]
    searches = [
        (None, "recent"),
        ("", "title"),
        ("CAFE", "title"),
        ("%", "content"),
        ("a_b", None),
        ("a_c", "all"),
    ]
    searches += [
        ("ㅈ", "all"),
        ("저", "all"),
        (" 전철 ", "Title"),
        ("lázy", "recent"),
        ("twin", "content"),
    ]
    rows = [
        {"request_kind": "ask", "request_text": text, "category_id": category_id}
        for text, category_id in questions
    ]
    rows += [
        {"request_kind": "search", "request_text": text, "search_scope": scope}
        for text, scope in searches
    ]
    return with_sequential_ids(
        "request_id", [{"requested_at": make_timestamp(2)} | row for row in rows]
    )


def _generate_random_rows(count: int, **choices: list) -> list[dict]:
    """Sample rows from each column's choices, add a few duplicates, assign sparse IDs and shuffle the result."""
    rng = random.Random(7)
    rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]
    rows = [row | {"row_id": i**3 - 500} for i, row in enumerate(rows + rows[:5])]
    return rng.sample(rows, len(rows))


def _station_readings() -> list[dict]:
    timestamps = [datetime.datetime(2024, 3, day, 2, 30) for day in range(8, 14)]
    return _generate_random_rows(
        120,
        observed_at=[*timestamps, None],
        report_no=[*(f"R{i}" for i in range(999)), *[None] * 50],
        station_code=["ST-0", "ST-0", "st-0", "", "missing", None],
        region_name=["North", " North", "북부", "🌿", "ｚ", None],
        day_of_week=[1, 2, 7, None],
        temperature=[-55.0, -0.0, 0.0, 1.25, 2.5, 3.75, 75.0, math.nan, None],
        humidity=[*range(40, 50), None],
        wind_speed=[0.1, math.nan],
        precipitation=[*[0.0] * 9, 4.2],
        pressure=[1000 + i * 1e-3 for i in range(50)],
        snow_depth=[*[None] * 9, 1.0, 2.0],
        visibility=[
            "12,400",
            "8,100[2]",
            f"{HARD_SPACE}7",
            "1e3",
            ".5",
            "5.",
            "[a]9",
            "1d",
        ],
        cloud_cover=["35%", "0%", "100%", "7%", "%"],
        ground_temp=[*"123456789", "-4.5", "−4.5", None],
        inspected_on=[
            *(f"2024/02/2{i}" for i in range(10)),
            " 2024/01/01 ",
            "2023/02/29",
            "20240101",
            None,
        ],
        unit_system=["metric"],
        remark=[*[None] * 20, "NA", 'a "b",\nc\\', " ", "", "cr\r\nlf"],
        sky=["clear", "rain", "fog", None],
        dust_value=[*(i * 1.5 for i in range(30)), math.nan, None],
    )


def _subscribers() -> list[dict]:
    flag_columns = "payment_method_credit_card payment_method_paypal region_north region_south region_west".split()
    return _generate_random_rows(
        120,
        **dict.fromkeys(flag_columns, [0, 0, 1, 2, -1, None]),
        **dict.fromkeys(
            ["age", "calls", "customer_support_calls"], [*range(20, 30), 900, None]
        ),
        monthly_charge=[-400.0, *(i / 7 for i in range(20)), math.nan],
        data_usage=[1.0, 2.0, 3.0, 4.0, 1e12, None],
        contract_length=[*[12] * 9, 36],
        gender=[1],
        churn=[0, 0, 0, 1, 1, 2, None],
    )


def _heart_exams() -> list[dict]:
    text_choices = dict.fromkeys(
        "sex chestpaintype restingecg exerciseangina st_slope".split(),
        ["A", " A", "a", "", None],
    )
    return _generate_random_rows(
        120,
        **text_choices,
        **dict.fromkeys(
            ["age", "restingbp", "cholesterol", "maxhr"],
            [0, *range(120, 132), 600, None],
        ),
        fastingbs=[*[0] * 8, 1, None],
        oldpeak=[0.0, 0.5, 1.0, 1.5, math.nan],
        heartdisease=[0, 0, 1, 1, None],
    )


def _documents() -> list[dict]:
    texts = [
        None,
        "",
        " ",
        "abc",
        "ab",
        f" A{WIDE_SPACE}\tÉ🦊 ",
        SAMPLE_TEXT * 30,
        "a" + " " * 1300 + "b",
    ]
    return with_sequential_ids(
        "doc_id",
        [
            {"text": text}
            for text in texts + ["🦊" * size for size in (500, 501, 900, 901)]
        ],
    )


def write_edge_case_tables(output_dir: Path) -> str:
    builders = (
        *(
            _api_payloads,
            _dataset_archives,
            _web_fetches,
            _uploads,
            _library_docs,
            _run_manifests,
        ),
        *(
            _catalog_edits,
            _user_requests,
            _station_readings,
            _subscribers,
            _heart_exams,
            _documents,
        ),
    )
    tables = {builder.__name__.lstrip("_"): builder() for builder in builders}
    tables["categories"] = with_sequential_ids(
        "category_id",
        [{"category_name": name} for name in ("Weather", "Old", "Unused")],
    )
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
