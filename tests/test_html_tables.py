"""Odd page tables, made up for the test."""

from lantern.sources.html_tables import page_table_rows, unique_headers


def rows(html: str) -> list[dict]:
    return [dict(zip(keys, vals, strict=True)) for *_, keys, vals in page_table_rows(1, html)]


def test_a_row_that_is_only_spanned_from_above_stays():
    html = "<table><tr><th>A<th>B</tr><tr><td rowspan=2>1<td rowspan=2>2</tr><tr></tr><tr><td>3<td>4</tr></table>"
    assert rows(html) == [{"A": "1", "B": "2"}, {"A": "1", "B": "2"}, {"A": "3", "B": "4"}]


def test_repeated_headers_never_take_a_name_that_exists():
    assert len(set(unique_headers(["A", "A", "A.1"]))) == 3


def test_a_cell_open_at_the_end_of_the_page_stays():
    assert rows("<table><tr><th>A<th>B<tr><td>1<td>2") == [{"A": "1", "B": "2"}]


def test_empty_headers_are_named_by_their_column():
    html = "<table><tr><th>A<th><th>A<th>Unnamed: 1</tr><tr><td>1<td>2<td>3<td>4<td>5</tr></table>"
    assert rows(html) == [{"A": "1", "Unnamed: 1": "2", "A.1": "3", "Unnamed: 1.1": "4"}]
    assert unique_headers(["A", "A", "A.1"]) == ["A", "A.2", "A.1"]


def test_rows_without_cells_count():
    html = "<table><tr><th>A</tr><tr></tr><tr><td>1</tr><tr></tr></table><table><tr></tr><tr><td>1</tr></table>"
    assert [(t, r) for _, t, r, *_ in page_table_rows(1, html)] == [(0, 0), (0, 1), (0, 2), (1, 0)]
    assert rows(html) == [{}, {"A": "1"}, {}, {}]


def test_huge_spans_end_with_the_table():
    html = "<table><tr><th colspan=1000000000>A</tr><tr><td rowspan=1000000000>1<td>2</tr><tr><td>3</tr></table>"
    first, second = rows(html)
    assert len(first) == 2 and list(second.values()) == ["1", "3"]
