"""Reading delivered CSV files with odd cells."""

import pytest

from lantern.sources.csv_import import NULL_MARKERS, read_delivered_csv
from lantern.sources.tables import _schema, D, L, S

SCHEMA = _schema(("source_row", L), ("title", S), ("score", D))


def delivered(spark, tmp_path, text):
    (tmp_path / "films.csv").write_bytes(("source_row,title,score\n" + text).encode())
    return [tuple(r) for r in read_delivered_csv(spark, str(tmp_path / "films.csv"), SCHEMA).orderBy("source_row").collect()]


def test_every_null_marker_counts_quoted_or_not(spark, tmp_path):
    markers = ["", *NULL_MARKERS]
    assert len(markers) == 18
    text = "".join(f'{i},{m},{m}\n{i + 100},"{m}","{m}"\n' for i, m in enumerate(markers))
    assert all(r[1:] == (None, None) for r in delivered(spark, tmp_path, text))


def test_other_cells_stay_as_they_are(spark, tmp_path):
    titles = ["None", " NA", "na", "Null", "a\\", "\\", 'say "hi"', '"', "a,b", "two\nlines", "two\r\nlines", "end ", "  é  ", "#N/A ", "\\N", "a\\\"b", "'"]
    text = "".join('{},"{}",{}\n'.format(i, t.replace('"', '""'), i + 0.5) for i, t in enumerate(titles))
    assert delivered(spark, tmp_path, text) == [(i, t, i + 0.5) for i, t in enumerate(titles)]
    bare = [t for t in titles if not set(t) & set('",\r\n')]
    assert delivered(spark, tmp_path, "".join(f"{i},{t},1\n" for i, t in enumerate(bare))) == [(i, t, 1.0) for i, t in enumerate(bare)]


def test_cells_of_a_wrong_type_and_ragged_rows_are_errors(spark, tmp_path):
    for text in ("1,a,many\n", "x,a,1\n", "1,a\n", "1,a,2,3\n"):
        with pytest.raises(Exception, match="CAST_INVALID_INPUT|MALFORMED"):
            delivered(spark, tmp_path, text)
    assert delivered(spark, tmp_path, "") == []
