"""Delivered CSV files: parsing, quarantine, append-once ingest and refreshes."""

import collections

import duckdb
import pytest
from basketflow.plans import ingest as ingest_plan
from basketflow.schemas import RAW_COLUMNS
from basketflow.sources import incoming
from basketflow.sources.tables import TableStore

HEADER = ",".join(RAW_COLUMNS)


def naive_parse(line):
    """Straightforward character-by-character CSV reading, used as the expected behaviour."""
    cells, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return "unclosed_quote", None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            cells.append("".join(buf))
            if j == n:
                return "ok", cells
            if line[j] != ",":
                return "malformed", None
            i = j + 1
        else:
            j = line.find(",", i)
            if j < 0:
                cells.append(line[i:] or None)
                return "ok", cells
            cells.append(line[i:j] or None)
            i = j + 1


def is_header_cells(cells):
    return cells is not None and len(cells) == 9 and sorted((c or "").strip().lower() for c in cells) == sorted(RAW_COLUMNS)


def expected_outcome(files):
    quarantined, records = set(), {}
    for f, lines in files.items():
        st, head = naive_parse(lines.get(1, ""))
        if not (st == "ok" and is_header_cells(head)):
            quarantined |= {(f, no, "bad_header") for no in lines}
            continue
        names = [c.strip().lower() for c in head]
        for no, line in lines.items():
            if no == 1 or line.strip() == "":
                continue
            st, cells = naive_parse(line)
            if st == "ok" and is_header_cells(cells):
                continue
            if st == "unclosed_quote":
                quarantined.add((f, no, "unclosed_quote"))
            elif st != "ok" or len(cells) != 9:
                quarantined.add((f, no, "wrong_cell_count"))
            else:
                records[(f, no)] = dict(zip(names, cells))
    return quarantined, records


# Lines made up for the test: quoting corner cases, a reordered header and broken lines.
ODD_FILES = {
    "in/a.csv": [
        HEADER,
        '2025-11-01 10:00:00,S1,U1,view,ITEM_1,1.00,search,"{""device"":""mobile""}","{""category"":""Home""}"',
        '2025-11-01 10:01:00,S1,U1,cart,ITEM_1,"1,299.00",,"","{""category"":""Home"",""brand"":""A, B""}"',
        "",
        HEADER.upper(),
        '2025-11-01 10:02:00,S1,U1,purchase,ITEM_1,1.00,,,"{""category"":""Ho',
        "2025-11-01 10:03:00,S1,U1,view,ITEM_1,1.00,,,,extra",
        "2025-11-01 10:04:00,S1,U1,view",
        '2025-11-01 10:05:00,S1,U1,view,ITEM_2,2.00,ab"c,,""',
    ],
    "in/b.csv": [
        "event_type,product_id,price,referrer,user_metadata,product_metadata,timestamp,session_id,user_id",
        "view,ITEM_9,9.00,email,,,2025-11-02 08:00:00,S9,U9",
    ],
    "in/c.csv": [
        "timestamp,session_id,user_id,event_type,product,price,referrer,user_metadata,product_metadata",
        "2025-11-02 08:00:00,S9,U9,view,ITEM_9,9.00,email,,",
    ],
}


@pytest.fixture(scope="module")
def odd_lines(spark):
    rows = [(f, i + 1, line) for f, lines in ODD_FILES.items() for i, line in enumerate(lines)]
    rows += [("in/b.csv", i + 1, line) for i, line in enumerate(ODD_FILES["in/b.csv"])]  # delivered twice
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_odd_lines_follow_naive_parser(odd_lines):
    parsed = incoming.parse_lines(odd_lines)
    got_q = {(r.file_name, r.line_no, r.reason) for r in incoming.quarantine(parsed).collect()}
    got_r = {(r.file_name, r.line_no): r.asDict() for r in incoming.records(parsed).collect()}
    files = {f: {i + 1: l for i, l in enumerate(lines)} for f, lines in ODD_FILES.items()}
    exp_q, exp_r = expected_outcome(files)
    assert got_q == exp_q
    assert set(got_r) == set(exp_r)
    for k, cells in exp_r.items():
        assert {c: got_r[k][c] for c in RAW_COLUMNS} == {c: cells[c] for c in RAW_COLUMNS}
    assert got_r[("in/a.csv", 3)]["price"] == "1,299.00" and got_r[("in/a.csv", 3)]["user_metadata"] == ""
    assert got_r[("in/a.csv", 3)]["referrer"] is None


def test_file_report_laws(odd_lines):
    parsed = incoming.parse_lines(odd_lines)
    kept = ingest_plan.clean_records(incoming.records(parsed))
    rep = {r.file_name: r for r in incoming.file_report(odd_lines, parsed, kept).collect()}
    assert rep["in/b.csv"].copies == 2 and rep["in/b.csv"].lines == 2
    assert not rep["in/c.csv"].header_ok and rep["in/c.csv"].rejected == 2
    for r in rep.values():
        if r.header_ok:
            assert r.lines == 1 + r.parsed + r.rejected + r.skipped
        assert r.kept <= r.parsed


def test_ingest_appends_each_file_once(spark, odd_lines, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = ingest_plan.ingest(store, odd_lines).count()
    again = ingest_plan.ingest(store, odd_lines).count()
    assert first == again == 4
