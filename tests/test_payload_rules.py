"""Strict reading of JSON statuses and timeline pages; all payloads are made up."""

import pytest

from tagwise.sources import payloads

STATUS_CASES = {
    '{"text": "a", "id": 7}': None,
    '\t\n{"text": "a"}': None,
    '{"text": "a", "limit": 5, "truncated": "yes", "user": {"id": 99999999999999999999}}': None,
    '{"text": 5}': "no text",
    '{"text": {"a": 1}}': "no text",
    '{"text": "a"} xyz': "invalid json",
    '{"text": "a"}, {"text": "b"}': "invalid json",
    '["text"]': "invalid json",
    "": "invalid json",
    '{"delete": {"status": {"id": 1}}}': "delete notice",
    '{"limit": {"track": 3}}': "limit notice",
    '{"text": null}': "no text",
}


@pytest.fixture(scope="module")
def reasons(spark):
    rows = spark.createDataFrame(list(enumerate(STATUS_CASES)), "line_id long, value string")
    return {r["value"]: r["reject_reason"] for r in payloads.parse_status_lines(rows).collect()}


@pytest.mark.parametrize("line", STATUS_CASES)
def test_status_lines(reasons, line):
    assert reasons[line] == STATUS_CASES[line]


def test_timeline_pages(spark):
    bodies = [
        '{"data": [{"id": "1", "text": "a"}, {"id": "2", "text": 5}, {"text": "b"}], "errors": "some"}',
        '\n{"data": []}',
        '{"data": [{"text": "a"}]} x',
        '{"errors": [{"title": "gone"}]}',
        '{"meta": {}}',
    ]
    pages = spark.createDataFrame(
        [(i, "u", b) for i, b in enumerate(bodies)], "page_id long, user_id string, body string"
    )
    items = [(r["page_id"], r["item_pos"], r["item_id"], r["text"]) for r in payloads.timeline_items(pages).collect()]
    assert sorted(items) == [(0, 0, "1", "a"), (0, 2, None, "b")]
    rejects = {r["page_id"]: r["reason"] for r in payloads.timeline_rejects(pages).collect()}
    assert rejects == {2: "invalid json", 3: "error response", 4: "no data"}
